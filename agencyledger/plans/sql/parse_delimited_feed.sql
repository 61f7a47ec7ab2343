-- Every receipt line parses back to the source values, amount at 2 decimals.
SELECT id, operation_code, receipt_no, move_no, CAST(round(amount, 2) AS DECIMAL(25,2)) AS amount, data_date
FROM receipt_moves
