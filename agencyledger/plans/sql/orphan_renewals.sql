-- Renewal movements without a portfolio line, or once per matching line with a NULL active flag.
SELECT m.policy, m.line, m.bond, m.data_date, m.batch_name, p.active AS portfolio_active
FROM portfolio_moves m
LEFT JOIN portfolio p ON p.policy = m.policy AND (m.line <> 'CAUCION' OR p.bond = m.bond)
WHERE m.move_type = 2 AND m.data_date >= DATE '2023-01-01'
  AND (p.policy IS NULL OR p.active IS NULL)
  AND (p.policy IS NOT NULL OR NOT EXISTS (
        SELECT 1 FROM portfolio q WHERE q.policy = m.policy AND (m.line <> 'CAUCION' OR q.bond = m.bond)))
