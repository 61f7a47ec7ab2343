-- Credit rows whose mediation starts after the policy expires.
SELECT policy, policy_year, broker, starts_on, expires_on FROM portfolio
WHERE line = 'CREDITO' AND starts_on > expires_on
