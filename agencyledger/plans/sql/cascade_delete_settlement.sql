-- Settlements left after undoing Diciembre 2024 settlements created from 2024-12-26, with line counts.
SELECT settlement_id, CAST(len(lines) AS INTEGER) AS lines FROM settlements
WHERE NOT coalesce(period_id IN (SELECT period_id FROM periods WHERE removed_on = DATE '2200-01-01'
                                 AND name = 'Diciembre 2024')
                   AND created_at >= TIMESTAMP '2024-12-26 00:00:00', FALSE)
