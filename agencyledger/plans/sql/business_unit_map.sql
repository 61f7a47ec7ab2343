-- Mask of each business unit name on 2024-12-31, where all its positions agree.
SELECT business_unit,
       CASE WHEN count(DISTINCT unit_mask) = 1 THEN any_value(unit_mask) END AS unit_mask,
       CASE WHEN count(DISTINCT unit_mask) = 1 THEN 'ok' ELSE 'ambiguous' END AS match_status,
       count(DISTINCT position_id) AS positions
FROM brokers
WHERE removed_on = DATE '2200-01-01' AND valid_from <= DATE '2024-12-31' AND DATE '2024-12-31' < valid_to
  AND business_unit IS NOT NULL
GROUP BY business_unit
