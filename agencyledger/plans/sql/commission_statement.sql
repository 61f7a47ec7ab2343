-- New-business and renewal credits of live periods with transaction, broker and share.
WITH p AS (
  SELECT period_id, name AS period_name, starts_on FROM periods WHERE removed_on = DATE '2200-01-01'
), c AS (
  SELECT c.*, p.period_name, p.starts_on,
         CASE WHEN c.name LIKE 'CD_%_Comision_Emision%' THEN 'EMI'
              WHEN c.name LIKE 'CD_%_Comision_Renovacion%' THEN 'REN' END AS commission_type
  FROM credits c JOIN p ON c.period_id = p.period_id
  WHERE c.name LIKE 'CD_%_Comision_Emision%' OR c.name LIKE 'CD_%_Comision_Renovacion%'
), b AS (
  SELECT c.credit_id, b.position, b.broker, b.subcode, b.broker_type, b.first_name, b.surname,
         row_number() OVER (PARTITION BY c.credit_id ORDER BY b.valid_from DESC, b.version_id DESC) AS rn
  FROM c JOIN brokers b ON b.position_id = c.position_id AND b.removed_on = DATE '2200-01-01'
       AND b.valid_from <= c.starts_on AND c.starts_on < b.valid_to
), s AS (
  SELECT txn_id, position, share,
         row_number() OVER (PARTITION BY txn_id, position ORDER BY set_no DESC, share DESC) AS rn
  FROM assignments
)
SELECT c.credit_id, c.period_name, c.commission_type, t.company, t.branch, b.broker, b.subcode,
       b.broker_type,
       CASE WHEN b.surname IS NULL THEN NULL WHEN b.first_name IS NULL THEN b.surname
            ELSE b.first_name || ' ' || b.surname END AS broker_name,
       substr(t.order_id, 1, 3) AS modality, t.policy, t.receipt_no, t.policy_year, t.holder,
       CAST(round(t.value, 2) AS DECIMAL(10,2)) AS premium,
       CAST(round(c.rate, 4) AS DECIMAL(10,4)) AS rate,
       CAST(round(c.commission, 2) AS DECIMAL(10,2)) AS commission,
       c.receipt_status, c.currency, c.is_transfer,
       CAST(round(s.share * 100, 2) AS DECIMAL(10,2)) AS share,
       CAST(t.compensation_on AS DATE) AS compensation_on, t.order_id, t.line_no, t.subline
FROM c
LEFT JOIN transactions t ON t.txn_id = c.txn_id
LEFT JOIN b ON b.credit_id = c.credit_id AND b.rn = 1
LEFT JOIN s ON s.txn_id = c.txn_id AND s.position = b.position AND s.rn = 1
