-- Positions each tax id holds on 2024-06-30.
WITH r AS (SELECT DISTINCT tax_id FROM brokers WHERE tax_id IS NOT NULL),
h AS (
  SELECT tax_id, version_id, position_id, position, title, business_unit FROM brokers
  WHERE removed_on = DATE '2200-01-01' AND valid_from <= DATE '2024-06-30' AND DATE '2024-06-30' < valid_to
    AND role_from <= DATE '2024-06-30' AND (role_to > DATE '2024-06-30' OR role_to IS NULL)
)
SELECT r.tax_id, h.version_id, h.position_id, h.position, h.title, h.business_unit,
       CASE WHEN h.version_id IS NULL THEN 'missing' ELSE 'ok' END AS match_status
FROM r LEFT JOIN h ON h.tax_id = r.tax_id
