-- Receipt movement keys loaded more than once, with first and current versions.
WITH v AS (
  SELECT *,
         row_number() OVER (PARTITION BY operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type
                            ORDER BY data_date, id) AS first_rank,
         row_number() OVER (PARTITION BY operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type
                            ORDER BY data_date DESC, id DESC) AS last_rank,
         count(*) OVER (PARTITION BY operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type) AS versions
  FROM receipt_moves WHERE operation_code IS NOT NULL
)
SELECT f.operation_code, f.bond, f.receipt_no, f.move_no, f.levy_code, f.risk_code, f.move_type, f.versions,
       f.id AS first_id, f.amount AS first_amount, l.id AS current_id, l.amount AS current_amount,
       l.data_date AS current_data_date, CAST(l.amount - f.amount AS DECIMAL(26,10)) AS amount_change
FROM v f JOIN v l
  ON f.operation_code = l.operation_code AND f.bond = l.bond AND f.receipt_no = l.receipt_no
 AND f.move_no = l.move_no AND f.levy_code = l.levy_code AND f.risk_code IS NOT DISTINCT FROM l.risk_code
 AND f.move_type = l.move_type
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.versions > 1
