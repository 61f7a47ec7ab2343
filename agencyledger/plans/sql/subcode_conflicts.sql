-- Credit rows of policy years whose active lines have fewer distinct brokers than sub-codes.
SELECT p.policy, p.policy_year, p.broker, p.subcode, p.active FROM portfolio p
JOIN (SELECT policy, policy_year FROM portfolio WHERE line = 'CREDITO' AND active = 1
      GROUP BY policy, policy_year
      HAVING count(DISTINCT broker) >= 1 AND count(DISTINCT broker) < count(DISTINCT subcode)) k
  ON k.policy = p.policy AND k.policy_year = p.policy_year
WHERE p.line = 'CREDITO'
