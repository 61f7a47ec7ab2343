-- Latest successful pay run of each live period.
SELECT period_name, period_id, run_id, stage, started_at FROM (
  SELECT p.name AS period_name, r.period_id, r.run_id, r.stage, r.started_at,
         row_number() OVER (PARTITION BY r.period_id ORDER BY r.started_at DESC, r.run_id DESC) AS rn
  FROM pay_runs r JOIN periods p ON p.period_id = r.period_id AND p.removed_on = DATE '2200-01-01'
  WHERE r.status = 'Successful' AND r.stage IN ('Pay', 'CompensateAndPay'))
WHERE rn = 1
