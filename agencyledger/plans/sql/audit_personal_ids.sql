-- NIF/NIE verdict per broker version.
WITH b AS (
  SELECT version_id, tax_id,
         TRY_CAST(translate(substr(tax_id, 1, 1), 'KLMXYZ', '000012') || substr(tax_id, 2, 7) AS BIGINT) AS n
  FROM brokers WHERE tax_id_type IN ('NIF', 'NIE')
), v AS (
  SELECT version_id, tax_id,
         CASE WHEN tax_id IS NULL THEN 'null'
              WHEN NOT regexp_full_match(tax_id, '[0-9KLMXYZ][0-9]{7}[A-Z]') THEN 'format'
              WHEN substr('TRWAGMYFPDXBNJZSQVHLCKE', CAST(n % 23 AS INTEGER) + 1, 1) <> substr(tax_id, 9, 1) THEN 'check'
              ELSE 'ok' END AS reason
  FROM b
)
SELECT version_id, tax_id, reason = 'ok' AS is_valid, reason FROM v
