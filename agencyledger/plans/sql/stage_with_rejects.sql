-- Reasons against each transaction, and its two status codes.
WITH a AS (
  SELECT a.txn_id, a.position, CAST(t.compensation_on AS DATE) AS as_of FROM assignments a JOIN transactions t USING (txn_id)
), asked AS (
  SELECT DISTINCT position, as_of FROM a
), matches AS (
  SELECT q.position, q.as_of, count(b.version_id) AS n
  FROM asked q LEFT JOIN brokers b ON b.position = q.position AND b.removed_on = DATE '2200-01-01'
       AND b.valid_from <= q.as_of AND q.as_of < b.valid_to AND b.role_from <= q.as_of
       AND (b.role_to > q.as_of OR b.role_to IS NULL) AND b.title <> 'TTL_CO_CORREDOR'
  GROUP BY ALL
), positions AS (
  SELECT txn_id, bool_or(n = 0) AS missing, bool_or(n > 1) AS ambiguous FROM a JOIN matches USING (position, as_of) GROUP BY ALL
), judged AS (
  SELECT t.*, list_filter([
    CASE WHEN p.ambiguous THEN 'position_ambiguous' END, CASE WHEN p.missing THEN 'position_missing' END,
    CASE WHEN t.status = 'ERROR' THEN 'status' END,
    CASE WHEN length(order_id) > 40 OR length(event_type) > 40 OR length(batch_name) > 90 OR length(product) > 127
         THEN 'width' END], lambda x: x IS NOT NULL) AS reasons
  FROM transactions t LEFT JOIN positions p USING (txn_id)
), firsts AS (
  SELECT order_id, line_no, subline, event_type, min(txn_id) AS first_id FROM judged WHERE len(reasons) = 0 GROUP BY ALL
)
SELECT txn_id, reasons, CASE WHEN len(reasons) > 0 THEN 3 ELSE 2 END AS prestage_status,
       CASE WHEN len(reasons) > 0 THEN 1 WHEN txn_id > first_id THEN 4 ELSE 3 END AS stage_status
FROM judged j LEFT JOIN firsts f ON j.order_id IS NOT DISTINCT FROM f.order_id AND j.line_no IS NOT DISTINCT FROM f.line_no
 AND j.subline IS NOT DISTINCT FROM f.subline AND j.event_type IS NOT DISTINCT FROM f.event_type
