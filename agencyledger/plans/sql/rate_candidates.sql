-- Plan rows valid on each portfolio line's effect date for its exact product or 3-character prefix.
WITH r AS (
  SELECT DISTINCT broker || '-' || subcode AS position, product, effect_on AS as_of FROM portfolio
)
SELECT r.position, r.product, r.as_of, p.plan_id,
       CASE WHEN max(p.product = r.product) THEN 'exact' ELSE 'prefix' END AS match,
       any_value(p.new_rate) AS new_rate, any_value(p.renewal_rate) AS renewal_rate
FROM r JOIN rate_plan p ON p.position = r.position AND p.valid_from <= r.as_of AND r.as_of < p.valid_to
     AND (p.product = r.product OR p.product = substr(r.product, 1, 3))
GROUP BY r.position, r.product, r.as_of, p.plan_id
