-- Dense stage ids in transaction order, repeat flags and stage statuses.
WITH t AS (
  SELECT *, row_number() OVER (ORDER BY txn_id) AS stage_id,
         txn_id > min(txn_id) OVER (PARTITION BY order_id, line_no, subline, event_type) AS already_staged
  FROM transactions
)
SELECT txn_id, stage_id, order_id, line_no, subline, event_type, already_staged,
       CAST(CASE WHEN already_staged THEN 4 WHEN status = 'ERROR' THEN 1 ELSE 3 END AS INTEGER) AS stage_status,
       batch_name
FROM t
