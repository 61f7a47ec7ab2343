-- Receipt movements numbered in creation order and cut into batches of 1000.
SELECT id, row_number() OVER (ORDER BY data_date, id) AS row_no,
       CAST(floor((row_number() OVER (ORDER BY data_date, id) - 1) / 1000) + 1 AS BIGINT) AS batch_no
FROM receipt_moves
