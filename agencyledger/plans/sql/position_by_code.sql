-- Each assignment's position resolved on its transaction's date, co-broker titles excluded.
WITH a AS (
  SELECT a.*, CAST(t.compensation_on AS DATE) AS as_of, row_number() OVER () AS rid
  FROM assignments a LEFT JOIN transactions t ON t.txn_id = a.txn_id
), m AS (
  SELECT a.rid, count(b.version_id) AS n, max(b.position_id) AS position_id, max(b.title) AS title,
         max(b.business_unit) AS business_unit
  FROM a LEFT JOIN brokers b ON b.position = a.position AND b.removed_on = DATE '2200-01-01'
       AND b.valid_from <= a.as_of AND a.as_of < b.valid_to AND b.role_from <= a.as_of
       AND (b.role_to > a.as_of OR b.role_to IS NULL) AND b.title <> 'TTL_CO_CORREDOR'
  GROUP BY a.rid
)
SELECT a.txn_id, a.set_no, a.position, a.as_of,
       CASE WHEN m.n = 1 THEN 'ok' WHEN m.n = 0 THEN 'missing' ELSE 'ambiguous' END AS match_status,
       CASE WHEN m.n = 1 THEN m.position_id END AS position_id,
       CASE WHEN m.n = 1 THEN m.title END AS title,
       CASE WHEN m.n = 1 THEN m.business_unit END AS business_unit
FROM a JOIN m ON m.rid = a.rid
