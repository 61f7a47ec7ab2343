-- Portfolio, movement and receipt rows of every policy that carries a special rate.
WITH wanted AS (
  SELECT DISTINCT policy FROM portfolio
  WHERE special_new_rate IS NOT NULL OR special_renewal_rate IS NOT NULL
)
SELECT 'portfolio' AS source, policy, bond, policy_year, effect_on, CAST(NULL AS DATE) AS data_date,
       broker, CAST(NULL AS DECIMAL(25,10)) AS premium, CAST(NULL AS VARCHAR) AS status
FROM portfolio WHERE policy IN (SELECT policy FROM wanted)
UNION ALL
SELECT 'portfolio_moves', policy, bond, policy_year, effect_on, data_date, broker, CAST(NULL AS DECIMAL(25,10)), status
FROM portfolio_moves WHERE policy IN (SELECT policy FROM wanted)
UNION ALL
SELECT 'receipt_moves', TRY_CAST(substr(operation_code, 4, 8) AS BIGINT), bond, policy_year, effect_on,
       data_date, NULL, amount, status
FROM receipt_moves WHERE TRY_CAST(substr(operation_code, 4, 8) AS BIGINT) IN (SELECT policy FROM wanted)
