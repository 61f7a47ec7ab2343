-- Credits of the four non-sale concepts in live periods, with the broker valid on the period start.
WITH c AS (
  SELECT c.*, p.name AS period_name, p.starts_on
  FROM credits c JOIN periods p ON p.period_id = c.period_id AND p.removed_on = DATE '2200-01-01'
  WHERE c.name IN ('CD_SP_Subvenciones_Fijas', 'CD_SP_GastosAgencia', 'CD_SP_Prestamo_Cuota',
                   'CD_SP_Subvenciones_Complementaria')
), b AS (
  SELECT c.credit_id, b.position, b.first_name, b.surname,
         row_number() OVER (PARTITION BY c.credit_id ORDER BY b.valid_from DESC, b.version_id DESC) AS rn
  FROM c JOIN brokers b ON b.position_id = c.position_id AND b.removed_on = DATE '2200-01-01'
       AND b.valid_from <= c.starts_on AND c.starts_on < b.valid_to
)
SELECT c.credit_id, c.period_name, b.position,
       CASE WHEN b.surname IS NULL THEN NULL WHEN b.first_name IS NULL THEN b.surname
            ELSE b.first_name || ' ' || b.surname END AS broker_name,
       c.name AS concept, CAST(round(c.value, 2) AS DECIMAL(10,2)) AS value,
       CAST(round(c.commission, 2) AS DECIMAL(10,2)) AS commission, c.currency
FROM c LEFT JOIN b ON b.credit_id = c.credit_id AND b.rn = 1
