-- Commission-statement rows per compensation day.
SELECT CAST(t.compensation_on AS DATE) AS compensation_on, count(*) AS rows
FROM credits c
JOIN periods p ON p.period_id = c.period_id AND p.removed_on = DATE '2200-01-01'
LEFT JOIN transactions t ON t.txn_id = c.txn_id
WHERE c.name LIKE 'CD_%_Comision_Emision%' OR c.name LIKE 'CD_%_Comision_Renovacion%'
GROUP BY 1
