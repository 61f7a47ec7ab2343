-- Settlement lines of live periods, one row per line.
WITH s AS (
  SELECT s.settlement_id, p.name AS period_name, s.kind, s.position,
         CASE WHEN s.business_unit = 'Spain' THEN 'España' ELSE s.business_unit END AS country,
         unnest(s.lines) AS l
  FROM settlements s JOIN periods p ON p.period_id = s.period_id AND p.removed_on = DATE '2200-01-01'
)
SELECT settlement_id, l.line_no AS line_no, period_name, kind, position, country,
       l.amount AS line_amount, l.operation_code AS operation_code, l.policy AS policy, l.bond AS bond,
       l.receipt_no AS receipt_no, l.product AS product, l.event_type AS event_type
FROM s
