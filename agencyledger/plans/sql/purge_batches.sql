-- Receipt rows left after deleting batches named like REC_202401%; NULL batch names stay.
SELECT id, batch_name, data_date FROM receipt_moves
WHERE NOT coalesce(batch_name LIKE 'REC_202401%', FALSE)
