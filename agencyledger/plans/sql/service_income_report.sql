-- Service-income credits in the statement's shape, with a two-decimal rate.
WITH c AS (
  SELECT c.*, p.name AS period_name, p.starts_on
  FROM credits c JOIN periods p ON p.period_id = c.period_id AND p.removed_on = DATE '2200-01-01'
  WHERE c.name = 'CD_SP_Ingresos_Servicios'
), b AS (
  SELECT c.credit_id, b.position, b.broker, b.subcode, b.first_name, b.surname,
         row_number() OVER (PARTITION BY c.credit_id ORDER BY b.valid_from DESC, b.version_id DESC) AS rn
  FROM c JOIN brokers b ON b.position_id = c.position_id AND b.removed_on = DATE '2200-01-01'
       AND b.valid_from <= c.starts_on AND c.starts_on < b.valid_to
), s AS (
  SELECT txn_id, position, share,
         row_number() OVER (PARTITION BY txn_id, position ORDER BY set_no DESC, share DESC) AS rn
  FROM assignments
)
SELECT c.credit_id, c.period_name, 'Ingresos Servicios' AS commission_type, b.broker, b.subcode,
       CASE WHEN b.surname IS NULL THEN NULL WHEN b.first_name IS NULL THEN b.surname
            ELSE b.first_name || ' ' || b.surname END AS broker_name,
       CAST(round(t.value, 2) AS DECIMAL(10,2)) AS premium,
       CAST(round(c.rate, 2) AS DECIMAL(10,2)) AS rate,
       CAST(round(c.commission, 2) AS DECIMAL(10,2)) AS commission, c.currency,
       CAST(round(s.share * 100, 2) AS DECIMAL(10,2)) AS share
FROM c
LEFT JOIN transactions t ON t.txn_id = c.txn_id
LEFT JOIN b ON b.credit_id = c.credit_id AND b.rn = 1
LEFT JOIN s ON s.txn_id = c.txn_id AND s.position = b.position AND s.rn = 1
