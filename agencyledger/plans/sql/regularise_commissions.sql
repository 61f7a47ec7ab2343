-- New-business and renewal credits beside the commission their agreed rate grants.
WITH c AS (
  SELECT c.credit_id, c.position_id, c.product, c.value, c.commission, TRY_CAST(c.policy AS BIGINT) AS policy, p.starts_on,
         CASE WHEN c.name LIKE 'CD_%_Comision_Emision%' THEN 'EMI' ELSE 'REN' END AS commission_type,
         CAST(t.compensation_on AS DATE) AS day
  FROM credits c JOIN periods p ON p.period_id = c.period_id AND p.removed_on = DATE '2200-01-01'
  LEFT JOIN transactions t ON t.txn_id = c.txn_id
  WHERE c.name LIKE 'CD_%_Comision_Emision%' OR c.name LIKE 'CD_%_Comision_Renovacion%'
), b AS (
  SELECT c.credit_id, b.position, b.broker, b.subcode,
         row_number() OVER (PARTITION BY c.credit_id ORDER BY b.valid_from DESC, b.version_id DESC) AS rn
  FROM c JOIN brokers b ON b.position_id = c.position_id AND b.removed_on = DATE '2200-01-01'
   AND b.valid_from <= c.starts_on AND c.starts_on < b.valid_to
), x AS (
  SELECT c.*, b.position, b.broker, b.subcode FROM c LEFT JOIN b ON b.credit_id = c.credit_id AND b.rn = 1
), lines AS (
  SELECT DISTINCT policy, broker, subcode, effect_on, expires_on, 'EMI' AS commission_type, special_new_rate AS rate
  FROM portfolio WHERE active = 1 AND special_new_rate IS NOT NULL
  UNION
  SELECT DISTINCT policy, broker, subcode, effect_on, expires_on, 'REN', special_renewal_rate
  FROM portfolio WHERE active = 1 AND special_renewal_rate IS NOT NULL
), granted AS (
  SELECT x.credit_id, l.rate, 'special' AS source, 0 AS choice, l.effect_on AS since, -l.rate AS tie
  FROM x JOIN lines l ON l.policy = x.policy AND l.broker = x.broker AND l.subcode = x.subcode
   AND l.commission_type = x.commission_type AND l.effect_on <= x.day AND x.day < l.expires_on
  UNION ALL
  SELECT x.credit_id, CASE x.commission_type WHEN 'EMI' THEN r.new_rate ELSE r.renewal_rate END,
         CASE WHEN r.product = x.product THEN 'plan_exact' ELSE 'plan_prefix' END,
         CASE WHEN r.product = x.product THEN 1 ELSE 2 END, r.valid_from, r.plan_id
  FROM x JOIN rate_plan r ON r.position = x.position AND r.valid_from <= x.day AND x.day < r.valid_to
   AND r.product IN (x.product, substr(x.product, 1, 3))
), best AS (
  SELECT *, row_number() OVER (PARTITION BY credit_id ORDER BY choice, since DESC, tie) AS rn FROM granted
), amounts AS (
  SELECT x.credit_id, x.commission_type, g.rate AS granted_rate, coalesce(g.source, 'none') AS source,
         CAST(round(x.commission, 2) AS DECIMAL(25,2)) AS commission,
         CAST(round(CAST(x.value AS DECIMAL(18,4)) * CAST(g.rate AS DECIMAL(12,8)), 2) AS DECIMAL(25,2)) AS due
  FROM x LEFT JOIN best g ON g.credit_id = x.credit_id AND g.rn = 1
)
SELECT *, due - commission AS difference FROM amounts
