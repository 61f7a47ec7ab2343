-- The latest transaction of each staging key is live, all others are history.
WITH a AS (
  SELECT txn_id, count(*) AS n FROM assignments GROUP BY txn_id
), t AS (
  SELECT txn_id, lead(txn_id) OVER k AS later, lag(txn_id) OVER k AS earlier
  FROM transactions
  WINDOW k AS (PARTITION BY order_id, line_no, subline, event_type ORDER BY txn_id)
)
SELECT t.txn_id, CASE WHEN later IS NULL THEN 'live' ELSE 'history' END AS place,
       earlier IS NOT NULL AS already_staged, later AS replaced_by, coalesce(a.n, 0) AS assignments,
       CASE WHEN later IS NOT NULL THEN 1 END AS archived_by
FROM t LEFT JOIN a ON a.txn_id = t.txn_id
