-- Payments with the deposits they draw on, manual adjustments left out.
WITH live AS (
  SELECT * FROM brokers WHERE removed_on = DATE '2200-01-01'
  QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY valid_from DESC, version_id DESC) = 1
), codes AS (
  SELECT * FROM pay_codes WHERE removed_on = DATE '2200-01-01'
), months AS (
  SELECT period_id FROM periods WHERE removed_on = DATE '2200-01-01'
), traced AS (
  SELECT DISTINCT payment_id, deposit_id FROM pay_entries WHERE kind = 'TRACE' AND period_id IN (FROM months)
)
SELECT CAST(p.trial_run_at AS DATE) AS settlement_day, b.position, coalesce(b.first_name || ' ', '') || b.surname AS broker_name,
       CASE WHEN p.earning_code = 'SIN_PAGO' THEN 'SIN_PAGO' ELSE e.value END AS concept,
       round(p.value, 2) AS amount, p.currency, b.tax_id, b.tax_id_type, c.value AS company_id,
       '000' || CASE WHEN b.business_unit = 'SL_PORTUGAL' THEN 'V' ELSE r.value END AS payment_terms,
       CASE WHEN b.business_unit = 'SL_PORTUGAL' THEN 'V' ELSE r.value END AS route,
       t.payment_id, t.deposit_id
FROM pay_entries p
JOIN traced t ON p.entry_id = t.payment_id AND p.kind = 'PAYMENT' AND p.period_id IN (FROM months)
JOIN pay_entries d ON d.entry_id = t.deposit_id AND d.kind = 'DEPOSIT' AND d.name <> 'D_SP_Ajustes_Manuales'
LEFT JOIN live b ON p.position_id = b.position_id
LEFT JOIN codes e ON e.kind = 'EARNING_CODE' AND e.code = p.earning_code
LEFT JOIN codes r ON r.kind = 'ROUTE' AND r.code = b.payment_method || CASE WHEN b.self_billing = 1 THEN '1' ELSE '0' END
LEFT JOIN codes c ON c.kind = 'COMPANY'
 AND c.code = CASE WHEN d.company_flag = 'F' THEN '28' ELSE CAST(b.country AS VARCHAR) END
