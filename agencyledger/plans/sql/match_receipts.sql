-- Current receipts with the distinct brokers of their active portfolio lines.
WITH r AS (
  SELECT * FROM (
    SELECT *, substr(operation_code, 1, 3) AS modality, TRY_CAST(substr(operation_code, 4, 8) AS BIGINT) AS policy,
           row_number() OVER (PARTITION BY operation_code, bond, receipt_no, move_no, levy_code, risk_code, move_type
                              ORDER BY data_date DESC, id DESC) AS rn
    FROM receipt_moves WHERE operation_code IS NOT NULL)
  WHERE rn = 1
), m AS (
  SELECT DISTINCT r.id, p.broker, p.subcode, p.share
  FROM r JOIN portfolio p ON p.active = 1 AND p.policy = r.policy AND p.effect_on = r.effect_on
   AND CASE WHEN r.modality IN ('091', '098') THEN p.bond = r.bond
            ELSE p.policy_year = r.policy_year AND p.country = r.country END
)
SELECT r.id, r.policy, m.broker, m.subcode, m.share,
       CAST(round(CAST(r.amount AS DECIMAL(18,4)) * CAST(m.share AS DECIMAL(12,6)) * 0.01::DECIMAL(3,2), 2)
            AS DECIMAL(25,2)) AS part,
       CASE WHEN m.id IS NULL THEN 'NO_CARTERA' WHEN m.broker = '0000' THEN 'SIN MEDIADOR' ELSE 'ENVIADA' END AS outcome
FROM r LEFT JOIN m ON m.id = r.id
