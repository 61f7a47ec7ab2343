-- Receipt movements by month number, movement type and label, years merged.
SELECT CAST(month(data_date) AS INTEGER) AS month, move_type, move_label, count(*) AS rows
FROM receipt_moves GROUP BY ALL
