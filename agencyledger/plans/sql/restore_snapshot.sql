-- The restored version equals the copied portfolio.
SELECT policy, bond, policy_year, broker, subcode, active FROM portfolio
