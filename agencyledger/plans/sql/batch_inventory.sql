-- Distinct batch names per feed table with their row counts.
SELECT 'receipt_moves' AS table_name, batch_name, count(*) AS rows FROM receipt_moves GROUP BY batch_name
UNION ALL
SELECT 'portfolio_moves', batch_name, count(*) FROM portfolio_moves GROUP BY batch_name
UNION ALL
SELECT 'transactions', batch_name, count(*) FROM transactions GROUP BY batch_name
