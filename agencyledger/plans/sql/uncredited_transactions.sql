-- Transactions with no credit, one row per assignment.
SELECT t.txn_id, t.order_id, t.line_no, t.subline, t.event_type, t.status, t.value, t.compensation_on,
       a.position, a.set_no, a.share
FROM transactions t LEFT JOIN assignments a ON a.txn_id = t.txn_id
WHERE NOT EXISTS (SELECT 1 FROM credits c WHERE c.txn_id = t.txn_id)
