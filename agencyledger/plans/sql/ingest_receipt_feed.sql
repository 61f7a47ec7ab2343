-- Latest version of each keyed receipt movement.
SELECT id, operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type, amount, data_date,
       batch_name, status
FROM (SELECT *, row_number() OVER (
        PARTITION BY operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type
        ORDER BY data_date DESC, id DESC) AS rn
      FROM receipt_moves WHERE operation_code IS NOT NULL)
WHERE rn = 1
