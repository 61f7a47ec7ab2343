-- Credited value and commission per live period and position.
SELECT c.period_id, p.name AS period_name, c.position_id, count(*) AS credits,
       count(DISTINCT c.name) AS commission_type_count,
       CAST(sum(c.value) AS DECIMAL(38,10)) AS value,
       CAST(sum(c.commission) AS DECIMAL(38,10)) AS commission
FROM credits c JOIN periods p ON p.period_id = c.period_id AND p.removed_on = DATE '2200-01-01'
GROUP BY ALL
