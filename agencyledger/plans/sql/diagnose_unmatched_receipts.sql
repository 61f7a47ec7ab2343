-- First reason why each NO_CARTERA receipt found no portfolio line.
WITH r AS (
  SELECT id, operation_code, country, effect_on, policy_year, bond,
         TRY_CAST(substr(operation_code, 4, 8) AS BIGINT) AS policy,
         coalesce(substr(operation_code, 1, 3) IN ('091', '098'), TRUE) AS is_surety
  FROM receipt_moves WHERE status = 'NO_CARTERA'
), c AS (
  SELECT policy, policy_year, max(effect_on) AS e, min(active) AS a, max(country) AS k
  FROM portfolio GROUP BY policy, policy_year
), s AS (
  SELECT policy, bond, max(effect_on) AS e FROM portfolio GROUP BY policy, bond
)
SELECT r.id, r.operation_code, CAST(r.country AS VARCHAR) AS branch,
       CASE WHEN c.policy IS NULL THEN 'NO_POLIZA'
            WHEN c.e <> r.effect_on THEN 'FECHA_DISTINTA'
            WHEN c.a = 0 THEN 'ANULADA'
            WHEN c.k <> r.country THEN 'PAIS_DISTINTO'
            ELSE 'REVISAR' END AS reason,
       c.e AS portfolio_effect_on
FROM r LEFT JOIN c ON c.policy = r.policy AND c.policy_year = r.policy_year
WHERE NOT r.is_surety
UNION ALL
SELECT r.id, r.operation_code, CAST(r.country AS VARCHAR),
       CASE WHEN s.policy IS NULL THEN 'NO_POLIZA' WHEN s.e <> r.effect_on THEN 'FECHA_DISTINTA'
            ELSE 'REVISAR' END,
       s.e
FROM r LEFT JOIN s ON s.policy = r.policy AND s.bond = r.bond
WHERE r.is_surety
