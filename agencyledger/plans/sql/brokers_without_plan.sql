-- Spanish positions without a current surety plan for product 091 (three-valued NOT IN).
SELECT DISTINCT position FROM brokers
WHERE country = 116 AND position LIKE '%-%' AND NOT starts_with(position, '1109')
  AND position NOT IN (SELECT position FROM rate_plan WHERE product = '091'
                       AND valid_from <= DATE '2024-12-31' AND DATE '2024-12-31' <= valid_to)
