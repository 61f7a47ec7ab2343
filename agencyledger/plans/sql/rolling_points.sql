-- Six- and eighteen-month points per position and month end, legacy points included.
WITH live AS (
  SELECT period_id, starts_on FROM periods WHERE removed_on = DATE '2200-01-01'
), ends AS (
  SELECT DISTINCT CAST(ends_on - INTERVAL 1 DAY AS DATE) AS period_end,
         coalesce(actual_close, planned_close) AS close_on
  FROM periods WHERE removed_on = DATE '2200-01-01'
), c AS (
  SELECT cr.position_id, cr.policy, cr.value, l.starts_on AS period_start,
         CASE WHEN strpos(cr.product, '_') > 0 THEN split_part(cr.product, '_', 1) ELSE '' END AS line
  FROM credits cr JOIN live l ON l.period_id = cr.period_id
  WHERE cr.product NOT IN ('04_47', '04_72', '04_86', '04_80', '04_81', '04_82', '04_83', '04_84', '04_85')
    AND cr.product NOT LIKE '37_%' AND cr.product NOT LIKE '92_%' AND cr.product NOT LIKE '93_%'
    AND cr.product NOT LIKE '94_%'
), cancel AS (
  SELECT lpad(CAST(modality AS VARCHAR), CASE line WHEN 'CAUCION' THEN 3 ELSE 2 END, '0') AS line, CAST(policy AS VARCHAR) AS policy,
         min(effect_on) AS cancel_from
  FROM portfolio_moves WHERE move_type IN (3, 4) AND ends_on IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT c.*, e.period_end, e.close_on, n.months
  FROM c, ends e, (VALUES (6), (18)) n(months)
  WHERE c.period_start >= CAST(e.period_end - to_months(n.months) AS DATE) AND c.period_start < e.period_end
), kept AS (
  SELECT * FROM w
  WHERE NOT EXISTS (SELECT 1 FROM cancel k WHERE k.line = w.line AND k.policy = w.policy
                    AND k.cancel_from <= w.close_on)
    AND (w.policy IS NOT NULL OR NOT EXISTS (SELECT 1 FROM cancel k WHERE k.line = w.line
                                             AND k.cancel_from <= w.close_on))
), named AS (
  SELECT k.*, (SELECT b.position FROM brokers b
               WHERE b.position_id = k.position_id AND b.removed_on = DATE '2200-01-01'
                 AND b.valid_from <= k.period_end AND k.period_end < b.valid_to
               ORDER BY b.valid_from DESC, b.version_id DESC LIMIT 1) AS position
  FROM kept k
), credited AS (
  SELECT position, period_end, months, round(sum(value), 2) AS current_points, min(period_start) AS first_start
  FROM named WHERE position IS NOT NULL GROUP BY position, period_end, months
), lg AS (
  SELECT position, CAST(policy AS VARCHAR) AS policy, compensation_on,
         CASE WHEN concept = 'NMPRODUC' THEN -points ELSE points END AS points,
         CASE WHEN strpos(product, '_') > 0 THEN split_part(product, '_', 1) ELSE '' END AS line
  FROM legacy_points
  WHERE product NOT IN ('04_47', '04_72', '04_86', '04_80', '04_81', '04_82', '04_83', '04_84', '04_85')
    AND product NOT LIKE '37_%' AND product NOT LIKE '92_%' AND product NOT LIKE '93_%' AND product NOT LIKE '94_%'
), counted AS (
  -- Legacy entries end a month before the first credited period, counted back from the period end.
  SELECT g.position, g.period_end, g.months, round(sum(lg.points), 2) AS legacy_points
  FROM credited g JOIN ends e ON e.period_end = g.period_end JOIN lg ON lg.position = g.position
  WHERE lg.compensation_on >= CAST(g.period_end - to_months(g.months) AS DATE)
    AND lg.compensation_on < CAST(g.period_end
        - to_months(CAST(date_diff('month', g.first_start, g.period_end) + 1 AS INTEGER)) AS DATE)
    AND NOT EXISTS (SELECT 1 FROM cancel k WHERE k.line = lg.line AND k.cancel_from <= e.close_on
                    AND (k.policy = lg.policy OR lg.policy IS NULL))
  GROUP BY g.position, g.period_end, g.months
), every AS (
  SELECT position, period_end, months FROM credited
  UNION
  SELECT lg.position, e.period_end, n.months FROM lg, ends e, (VALUES (6), (18)) n(months)
  WHERE lg.compensation_on >= CAST(e.period_end - to_months(n.months) AS DATE) AND lg.compensation_on < e.period_end
)
SELECT position, period_end, months, current_points, legacy_points,
       CAST(coalesce(legacy_points, 0) + coalesce(current_points, 0) AS DECIMAL(25,4)) AS points
FROM every LEFT JOIN credited USING (position, period_end, months) LEFT JOIN counted USING (position, period_end, months)
