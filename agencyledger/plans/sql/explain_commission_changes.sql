-- Commission per month, position and currency, with what changed since the month before.
WITH a AS (
  SELECT CAST(date_trunc('month', p.starts_on) AS DATE) AS month, c.position_id, c.currency, c.policy, sum(c.commission) AS amount
  FROM credits c JOIN periods p USING (period_id) WHERE p.removed_on = DATE '2200-01-01' GROUP BY ALL
), later AS (
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, position_id, currency, policy, amount FROM a
), both_months AS (
  SELECT coalesce(a.month, b.month) AS month, coalesce(a.position_id, b.position_id) AS position_id,
         coalesce(a.currency, b.currency) AS currency, coalesce(a.policy, b.policy) AS policy, a.amount AS now, b.amount AS before
  FROM a FULL JOIN later b ON a.month = b.month AND a.position_id = b.position_id
    AND a.currency IS NOT DISTINCT FROM b.currency AND a.policy IS NOT DISTINCT FROM b.policy
)
SELECT month, position_id, currency, coalesce(sum(now), 0) AS current, coalesce(sum(before), 0) AS previous,
       coalesce(sum(now) FILTER (policy IS NOT NULL AND before IS NULL), 0) AS gained,
       coalesce(-sum(before) FILTER (policy IS NOT NULL AND now IS NULL), 0) AS lost,
       coalesce(sum(now - before) FILTER (policy IS NOT NULL), 0) AS kept,
       coalesce(sum(coalesce(now, 0) - coalesce(before, 0)) FILTER (policy IS NULL), 0) AS other
FROM both_months WHERE month <= (SELECT max(month) FROM a) GROUP BY month, position_id, currency
