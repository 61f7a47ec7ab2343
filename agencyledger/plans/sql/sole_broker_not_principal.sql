-- Rows of lines with exactly one active row, not flagged principal.
SELECT p.policy, p.bond, p.policy_year, p.broker, p.subcode, p.is_principal, p.active FROM portfolio p
JOIN (SELECT policy, bond, policy_year FROM portfolio WHERE active = 1
      GROUP BY ALL HAVING count(*) = 1) k
  ON k.policy = p.policy AND k.bond = p.bond AND k.policy_year = p.policy_year
WHERE p.is_principal <> 1
