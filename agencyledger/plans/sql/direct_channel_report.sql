-- Direct-channel sales never also sent to a broker under the same order, line and subline.
SELECT t.txn_id, t.company, t.branch, t.currency, '0000' AS broker, '0000' AS subcode,
       substr(t.order_id, 1, 3) AS modality, t.policy, t.receipt_no, t.policy_year, t.bond,
       replace(t.holder, ',', ';') AS holder, CAST(t.effect_on AS DATE) AS effect_on,
       CAST(t.issued_on AS DATE) AS issued_on, CAST(t.collected_on AS DATE) AS collected_on,
       CAST(round(t.value, 2) AS DECIMAL(10,2)) AS amount,
       CAST(t.compensation_on AS DATE) AS compensation_on, t.batch_name
FROM transactions t
WHERE t.status = 'SIN MEDIADOR'
  AND NOT EXISTS (SELECT 1 FROM transactions e WHERE e.status = 'ENVIADA' AND e.order_id = t.order_id
                  AND e.line_no = t.line_no AND e.subline = t.subline)
