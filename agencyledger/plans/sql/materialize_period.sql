-- Statement rows of the latest live period, with numeric amounts and lineage ids.
WITH p AS (
  SELECT period_id, name FROM periods WHERE removed_on = DATE '2200-01-01'
  ORDER BY starts_on DESC LIMIT 1
)
SELECT p.name AS period_name, c.credit_id, c.txn_id, c.position_id,
       CASE WHEN c.name LIKE 'CD_%_Comision_Emision%' THEN 'EMI' ELSE 'REN' END AS commission_type,
       CAST(round(t.value, 2) AS DECIMAL(10,2)) AS premium, CAST(round(c.rate, 4) AS DECIMAL(10,4)) AS rate,
       CAST(round(c.commission, 2) AS DECIMAL(10,2)) AS commission
FROM credits c JOIN p ON p.period_id = c.period_id LEFT JOIN transactions t ON t.txn_id = c.txn_id
WHERE c.name LIKE 'CD_%_Comision_Emision%' OR c.name LIKE 'CD_%_Comision_Renovacion%'
