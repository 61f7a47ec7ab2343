-- Business unit of each assigned position code on 2024-06-30, support titles skipped.
WITH r AS (SELECT DISTINCT position FROM assignments),
m AS (
  SELECT r.position, count(b.version_id) AS n, max(b.unit_mask) AS unit_mask, max(b.business_unit) AS business_unit,
         max(b.position_id) AS position_id, max(b.title) AS title
  FROM r LEFT JOIN brokers b ON b.position = r.position AND b.removed_on = DATE '2200-01-01'
       AND b.valid_from <= DATE '2024-06-30' AND DATE '2024-06-30' < b.valid_to AND NOT starts_with(b.title, 'TTLS')
  GROUP BY r.position
)
SELECT position, CASE WHEN n = 1 THEN unit_mask END AS unit_mask,
       CASE WHEN n = 1 THEN business_unit END AS business_unit,
       CASE WHEN n = 1 THEN position_id END AS position_id, CASE WHEN n = 1 THEN title END AS title,
       CASE WHEN n = 1 THEN 'ok' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS match_status
FROM m
