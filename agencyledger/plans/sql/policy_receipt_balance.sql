-- Net amount and counts per policy over the latest version of each receipt movement key.
WITH cur AS (
  SELECT *, row_number() OVER (
    PARTITION BY operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type
    ORDER BY data_date DESC, id DESC) AS rn
  FROM receipt_moves WHERE operation_code IS NOT NULL
)
SELECT substr(operation_code, 1, 3) AS modality, substr(operation_code, 4, 8) AS policy,
       count(*) AS movements, count(DISTINCT receipt_no) AS receipts,
       CAST(sum(amount) AS DECIMAL(38,10)) AS net_amount, max(data_date) AS last_data_date
FROM cur WHERE rn = 1 GROUP BY ALL
