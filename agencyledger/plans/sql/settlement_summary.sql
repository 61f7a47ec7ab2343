-- Settlements of live periods with Spain relabelled.
SELECT s.settlement_id, p.name AS period_name, s.kind, s.concept,
       CAST(round(s.amount, 2) AS DECIMAL(10,2)) AS amount, s.currency, s.status, s.position,
       s.broker_name, CASE WHEN s.business_unit = 'Spain' THEN 'España' ELSE s.business_unit END AS country,
       s.company
FROM settlements s JOIN periods p ON p.period_id = s.period_id AND p.removed_on = DATE '2200-01-01'
