-- Fallback managers, by company and agency code, of assigned positions whose manager chain is missing on 2024-06-30.
WITH cur AS (
  SELECT * FROM brokers WHERE removed_on = DATE '2200-01-01'
    AND valid_from <= DATE '2024-06-30' AND DATE '2024-06-30' < valid_to
), units AS (
  SELECT r.position, max(b.unit_mask) AS unit_mask, max(b.position_id) AS position_id, count(b.version_id) AS n
  FROM (SELECT DISTINCT position FROM assignments) r
  LEFT JOIN cur b ON b.position = r.position AND NOT starts_with(b.title, 'TTLS')
  GROUP BY r.position
), v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY valid_from DESC, version_id DESC) AS rn
                 FROM cur) WHERE rn = 1
), m AS (
  SELECT position_id FROM v WHERE role_from <= DATE '2024-06-30' AND role_to > DATE '2024-06-30'
), missing AS (
  SELECT u.position, u.unit_mask FROM units u JOIN v ON v.position_id = u.position_id
  WHERE u.n = 1 AND NOT EXISTS (SELECT 1 FROM m WHERE m.position_id = v.manager_id)
), req AS (
  SELECT DISTINCT x.unit_mask, a.broker AS company_code, a.subcode AS agency_code
  FROM assignments a JOIN missing x ON x.position = a.position
), by_code AS (
  SELECT title, broker, position FROM (
    SELECT *, row_number() OVER (PARTITION BY title, broker ORDER BY valid_from DESC, version_id DESC) AS rn FROM cur
    WHERE title IN ('TTL_SM_SOCIEDAD_MEDIACION', 'TTL_AS_AGENCIA_SOCIEDAD_MEDIACION')) WHERE rn = 1
)
SELECT q.unit_mask, q.company_code, q.agency_code,
       CASE WHEN q.unit_mask = 1 THEN c.position END AS manager3,
       CASE WHEN q.unit_mask = 1 AND q.company_code IS NOT NULL THEN 'TTL_SM_SOCIEDAD_MEDIACION' END AS manager3_title,
       CASE WHEN q.unit_mask = 1 THEN g.position END AS manager2,
       CASE WHEN q.unit_mask = 1 AND q.agency_code IS NOT NULL THEN 'TTL_AS_AGENCIA_SOCIEDAD_MEDIACION' END AS manager2_title
FROM req q
LEFT JOIN by_code c ON c.title = 'TTL_SM_SOCIEDAD_MEDIACION' AND c.broker = q.company_code
LEFT JOIN by_code g ON g.title = 'TTL_AS_AGENCIA_SOCIEDAD_MEDIACION' AND g.broker = q.agency_code
