-- Periods of each position in which one live version holds, found day by day.
WITH v AS (
  SELECT position_id, version_id, valid_from, valid_to FROM brokers
  WHERE removed_on = DATE '2200-01-01' AND valid_from < valid_to
), turns AS (
  SELECT position_id, unnest([valid_from, valid_to]) AS day FROM v
), parts AS (
  SELECT position_id, day, lead(day) OVER (PARTITION BY position_id ORDER BY day) AS until
  FROM (SELECT DISTINCT * FROM turns)
), held AS (
  SELECT p.position_id, p.day, p.until, arg_max(v.version_id, (v.valid_from, v.version_id)) AS version_id, count(*) > 1 AS overlapped
  FROM parts p JOIN v ON v.position_id = p.position_id AND v.valid_from <= p.day AND p.day < v.valid_to
  GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN lag(until) OVER w = day AND lag(version_id) OVER w = version_id THEN 0 ELSE 1 END AS starts
  FROM held WINDOW w AS (PARTITION BY position_id ORDER BY day)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY position_id ORDER BY day) AS run FROM marked
)
SELECT position_id, min(day) AS valid_from, max(until) AS valid_to, version_id, bool_or(overlapped) AS overlapped
FROM runs GROUP BY position_id, run, version_id
