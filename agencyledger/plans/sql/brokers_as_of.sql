-- Broker master on 2024-06-30: live versions valid on that day.
SELECT version_id, position_id, position, title, valid_from, valid_to FROM brokers
WHERE removed_on = DATE '2200-01-01' AND valid_from <= DATE '2024-06-30' AND DATE '2024-06-30' < valid_to
