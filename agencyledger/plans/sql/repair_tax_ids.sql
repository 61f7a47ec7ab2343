-- Cleaned or known ids proposed for those that fail both the personal and the company check.
WITH ids AS (
  SELECT tax_id FROM brokers WHERE tax_id IS NOT NULL UNION SELECT holder_tax_id FROM portfolio WHERE holder_tax_id IS NOT NULL
), every AS (
  SELECT tax_id AS source, tax_id AS text FROM ids
  UNION ALL
  SELECT tax_id, translate(regexp_replace(tax_id, '[\s.-]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FROM ids
), d AS (
  SELECT DISTINCT text, substr(text, 1, 1) AS first, substr(text, 9, 1) AS final,
         TRY_CAST(translate(substr(text, 1, 1), 'KLMXYZ', '000012') || substr(text, 2, 7) AS BIGINT) AS n,
         [TRY_CAST(substr(text, k, 1) AS INTEGER) FOR k IN [2, 3, 4, 5, 6, 7, 8]] AS b
  FROM every
), c AS (
  SELECT *, (10 - (b[2] + b[4] + b[6] + list_sum([(2 * x) // 10 + (2 * x) % 10 FOR x IN [b[1], b[3], b[5], b[7]]])) % 10) % 10 AS ctl FROM d
), checked AS (
  SELECT text, coalesce(regexp_full_match(text, '[0-9KLMXYZ][0-9]{7}[A-Z]')
                        AND substr('TRWAGMYFPDXBNJZSQVHLCKE', CAST(n % 23 AS INTEGER) + 1, 1) = final, FALSE)
    OR coalesce(regexp_full_match(text, '[ABCDEFGHJNPQRSUVW][0-9]{7}[ABCDEFGHIJ0-9]') AND CASE
         WHEN first IN ('N', 'P', 'Q', 'R', 'S', 'W') THEN final = substr('JABCDEFGHI', CAST(ctl AS INTEGER) + 1, 1)
         WHEN first IN ('A', 'B', 'E', 'H') THEN final = CAST(CAST(ctl AS INTEGER) AS VARCHAR)
           OR (substr(text, 2, 2) = '00' AND final = substr('JABCDEFGHI', CAST(ctl AS INTEGER) + 1, 1))
         ELSE final IN (substr('JABCDEFGHI', CAST(ctl AS INTEGER) + 1, 1), CAST(CAST(ctl AS INTEGER) AS VARCHAR)) END, FALSE) AS valid
  FROM c
), failing AS (
  SELECT i.tax_id, e.text AS cleaned, k.valid AS cleaned_valid
  FROM ids i JOIN checked own ON own.text = i.tax_id AND NOT own.valid
  JOIN every e ON e.source = i.tax_id AND e.text = translate(regexp_replace(i.tax_id, '[\s.-]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
  JOIN checked k ON k.text = e.text
  WHERE e.text <> '' GROUP BY ALL
), near AS (
  SELECT f.tax_id, count(DISTINCT i.tax_id) AS candidates, min(i.tax_id) AS known
  FROM failing f JOIN ids i ON NOT f.cleaned_valid AND length(i.tax_id) = length(f.cleaned)
    AND damerau_levenshtein(i.tax_id, f.cleaned) = 1
  JOIN checked v ON v.text = i.tax_id AND v.valid GROUP BY ALL
)
SELECT f.tax_id, CASE WHEN cleaned_valid THEN 'cleaned' WHEN candidates = 1 THEN 'known' ELSE 'none' END AS method,
       CASE WHEN cleaned_valid THEN cleaned WHEN candidates = 1 THEN known END AS proposal, coalesce(candidates, 0) AS candidates
FROM failing f LEFT JOIN near n ON n.tax_id = f.tax_id
