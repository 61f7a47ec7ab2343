-- CIF verdicts, strict and legacy, for company brokers and company-like portfolio holder ids.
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
