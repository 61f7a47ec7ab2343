-- Receipt movement rows per data date.
SELECT data_date, count(*) AS rows FROM receipt_moves GROUP BY data_date
