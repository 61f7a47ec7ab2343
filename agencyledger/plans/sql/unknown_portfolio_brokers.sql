-- Broker codes on lines in force on 2024-12-31 unknown to the broker master, except 0000.
SELECT DISTINCT p.broker FROM portfolio p
WHERE p.active = 1 AND p.starts_on <= DATE '2024-12-31' AND DATE '2024-12-31' < p.ends_on
  AND p.broker IS NOT NULL AND p.broker <> '0000'
  AND NOT EXISTS (SELECT 1 FROM brokers b WHERE b.broker = p.broker)
