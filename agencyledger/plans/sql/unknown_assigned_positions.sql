-- Assigned positions unknown to the broker master; NULL for unassigned transactions.
SELECT DISTINCT a.position FROM transactions t LEFT JOIN assignments a ON a.txn_id = t.txn_id
WHERE NOT EXISTS (SELECT 1 FROM brokers b WHERE b.position = a.position)
