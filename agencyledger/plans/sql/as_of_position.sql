-- Every credit with the broker version valid on its period's start, and a match status.
WITH c AS (
  SELECT c.credit_id, c.position_id, (SELECT min(p.starts_on) FROM periods p WHERE p.period_id = c.period_id) AS as_of
  FROM credits c
), m AS (
  SELECT c.credit_id, count(b.version_id) AS n, max(b.version_id) AS version_id, max(b.position) AS position,
         max(b.title) AS title
  FROM c LEFT JOIN brokers b ON b.position_id = c.position_id AND b.removed_on = DATE '2200-01-01'
       AND b.valid_from <= c.as_of AND c.as_of < b.valid_to
  GROUP BY c.credit_id
)
SELECT c.credit_id, c.position_id, c.as_of,
       CASE WHEN m.n = 1 THEN 'ok' WHEN m.n = 0 THEN 'missing' ELSE 'ambiguous' END AS match_status,
       CASE WHEN m.n = 1 THEN m.version_id END AS version_id,
       CASE WHEN m.n = 1 THEN m.position END AS position,
       CASE WHEN m.n = 1 THEN m.title END AS title
FROM c JOIN m ON m.credit_id = c.credit_id
