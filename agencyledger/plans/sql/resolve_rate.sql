-- Rates of each distinct active portfolio row: special, else exact plan, else prefix plan.
WITH l AS (
  SELECT DISTINCT * FROM portfolio WHERE active = 1
), c AS (
  SELECT r.position, r.product, r.as_of, p.plan_id, p.valid_from, p.new_rate, p.renewal_rate,
         max(p.product = r.product) OVER (PARTITION BY r.position, r.product, r.as_of, p.plan_id) AS exact
  FROM (SELECT DISTINCT broker || '-' || subcode AS position, product, effect_on AS as_of FROM l) r
  JOIN rate_plan p ON p.position = r.position AND p.valid_from <= r.as_of AND r.as_of < p.valid_to
       AND (p.product = r.product OR p.product = substr(r.product, 1, 3))
), b AS (
  SELECT *, row_number() OVER (PARTITION BY position, product, as_of
                               ORDER BY exact DESC, valid_from DESC, plan_id ASC) AS rn
  FROM c
)
SELECT l.policy, l.bond, l.policy_year, l.broker, l.subcode, l.product, l.effect_on,
       coalesce(l.special_new_rate, b.new_rate) AS new_rate,
       CASE WHEN l.special_new_rate IS NOT NULL THEN 'special'
            WHEN b.exact THEN 'plan_exact' WHEN b.exact = FALSE THEN 'plan_prefix' ELSE 'none' END AS new_rate_source,
       coalesce(l.special_renewal_rate, b.renewal_rate) AS renewal_rate,
       CASE WHEN l.special_renewal_rate IS NOT NULL THEN 'special'
            WHEN b.exact THEN 'plan_exact' WHEN b.exact = FALSE THEN 'plan_prefix' ELSE 'none' END AS renewal_rate_source
FROM l LEFT JOIN b ON b.position = l.broker || '-' || l.subcode AND b.product = l.product
     AND b.as_of = l.effect_on AND b.rn = 1
