-- Identifier verdicts counted per check, source and reason.
WITH personal AS (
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
), company AS (
WITH ids AS (
  SELECT 'brokers' AS source, version_id, tax_id FROM brokers WHERE tax_id_type = 'CIF'
  UNION ALL
  SELECT DISTINCT 'portfolio', CAST(NULL AS BIGINT), holder_tax_id FROM portfolio
  WHERE regexp_full_match(substr(holder_tax_id, 1, 1), '\pL')
    AND substr(holder_tax_id, 1, 1) NOT IN ('K', 'L', 'M', 'X', 'Y', 'Z')
), d AS (
  SELECT *, regexp_full_match(tax_id, '[ABCDEFGHJNPQRSUVW][0-9]{7}[ABCDEFGHIJ0-9]') AS shape,
         TRY_CAST(substr(tax_id, 2, 1) AS INTEGER) AS d1, TRY_CAST(substr(tax_id, 3, 1) AS INTEGER) AS d2,
         TRY_CAST(substr(tax_id, 4, 1) AS INTEGER) AS d3, TRY_CAST(substr(tax_id, 5, 1) AS INTEGER) AS d4,
         TRY_CAST(substr(tax_id, 6, 1) AS INTEGER) AS d5, TRY_CAST(substr(tax_id, 7, 1) AS INTEGER) AS d6,
         TRY_CAST(substr(tax_id, 8, 1) AS INTEGER) AS d7
  FROM ids
), c AS (
  SELECT *, (10 - (d2 + d4 + d6 + (2 * d1) // 10 + (2 * d1) % 10 + (2 * d3) // 10 + (2 * d3) % 10
                   + (2 * d5) // 10 + (2 * d5) % 10 + (2 * d7) // 10 + (2 * d7) % 10) % 10) % 10 AS ctl
  FROM d
), f AS (
  SELECT *, substr(tax_id, 9, 1) = substr('JABCDEFGHI', ctl + 1, 1) AS letter_ok,
         substr(tax_id, 9, 1) = CAST(ctl AS VARCHAR) AS digit_ok, substr(tax_id, 1, 1) AS first
  FROM c
), v AS (
  SELECT source, version_id, tax_id, first, shape,
         coalesce(shape AND CASE WHEN first IN ('N', 'P', 'Q', 'R', 'S', 'W') THEN letter_ok
                                 WHEN first IN ('A', 'B', 'E', 'H') THEN digit_ok OR (substr(tax_id, 2, 2) = '00' AND letter_ok)
                                 ELSE letter_ok OR digit_ok END, FALSE) AS is_valid
  FROM f
)
SELECT source, version_id, tax_id, is_valid,
       is_valid OR coalesce(shape AND first IN ('N', 'P', 'Q', 'R', 'S', 'W'), FALSE) AS legacy_valid
FROM v
), iban AS (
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
)
SELECT 'personal' AS "check", 'brokers' AS source, reason, count(*) AS rows FROM personal GROUP BY reason
UNION ALL
SELECT 'company', source, CASE WHEN is_valid THEN 'ok' WHEN legacy_valid THEN 'legacy' ELSE 'invalid' END, count(*)
FROM company GROUP BY 2, 3
UNION ALL
SELECT 'iban', 'brokers', reason, count(*) FROM iban GROUP BY reason
