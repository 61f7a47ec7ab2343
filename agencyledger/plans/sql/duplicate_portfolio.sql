-- Every row of policy lines holding a duplicate on the six identifying columns.
SELECT p.product, p.policy, p.bond, p.policy_year, p.broker, p.subcode, p.active, p.effect_on
FROM portfolio p
WHERE (p.product, p.policy, p.bond, p.policy_year) IN (
  SELECT (product, policy, bond, policy_year) FROM portfolio
  WHERE product IS NOT NULL AND policy IS NOT NULL AND bond IS NOT NULL AND policy_year IS NOT NULL
    AND broker IS NOT NULL AND subcode IS NOT NULL
  GROUP BY product, policy, bond, policy_year, broker, subcode HAVING count(*) >= 2)
