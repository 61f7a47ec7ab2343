-- The copy holds the portfolio's rows.
SELECT policy, bond, policy_year, broker, subcode, active FROM portfolio
