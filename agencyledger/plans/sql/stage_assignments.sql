-- Set numbers per transaction staging key, in (txn_id, position, share) order.
WITH a AS (
  SELECT a.txn_id, a.position, a.share, t.order_id, t.line_no, t.subline, t.event_type,
         CASE WHEN t.order_id IS NULL THEN a.txn_id END AS orphan
  FROM assignments a LEFT JOIN transactions t ON t.txn_id = a.txn_id
)
SELECT txn_id, position, share, order_id, line_no, subline, event_type,
       CAST(row_number() OVER (PARTITION BY order_id, line_no, subline, event_type, orphan
                               ORDER BY txn_id, position, share) AS INTEGER) AS new_set_no
FROM a
