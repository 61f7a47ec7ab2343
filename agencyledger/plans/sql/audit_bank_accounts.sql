-- IBAN verdict per broker version.
WITH c AS (
  SELECT version_id, regexp_replace(iban, '[ \-]', '', 'g') AS cleaned FROM brokers
), n AS (
  SELECT *, TRY_CAST(substr(cleaned, 5, 20) || CAST(ascii(substr(cleaned, 1, 1)) - 55 AS VARCHAR)
                     || CAST(ascii(substr(cleaned, 2, 1)) - 55 AS VARCHAR) || '00' AS HUGEINT) AS num
  FROM c
), v AS (
  SELECT version_id, cleaned,
         CASE WHEN cleaned IS NULL THEN 'null'
              WHEN NOT regexp_full_match(cleaned, '[A-Z]{2}[0-9]{22}') THEN 'format'
              WHEN TRY_CAST(substr(cleaned, 3, 2) AS INTEGER) <> 98 - CAST(num % 97 AS INTEGER) THEN 'check'
              ELSE 'ok' END AS reason
  FROM n
)
SELECT version_id, cleaned, reason = 'ok' AS is_valid, reason FROM v
