-- Every run with its live period's name and start.
SELECT r.run_id, r.period_id, p.name AS period_name, p.starts_on AS period_start, r.processing_unit, r.stage,
       r.status, r.started_at
FROM pay_runs r LEFT JOIN periods p ON p.period_id = r.period_id AND p.removed_on = DATE '2200-01-01'
