-- Last pay run before the last post that precedes the first finalisation (or 2025-06-30).
WITH r AS (SELECT * FROM pay_runs WHERE command = 'PipelineRun' AND status = 'Successful'),
f AS (
  SELECT period_id, processing_unit,
         coalesce(min(CASE WHEN stage = 'Finalize' THEN started_at END), TIMESTAMP '2025-06-30 00:00:00') AS finalize_at
  FROM r GROUP BY ALL
), p AS (
  SELECT f.*, (SELECT max(started_at) FROM r WHERE r.period_id = f.period_id AND r.processing_unit = f.processing_unit
                 AND r.stage = 'Post' AND r.started_at < f.finalize_at) AS post_at
  FROM f
)
SELECT p.period_id, p.processing_unit, p.finalize_at, p.post_at,
       (SELECT max(started_at) FROM r WHERE r.period_id = p.period_id AND r.processing_unit = p.processing_unit
          AND r.stage IN ('Pay', 'CompensateAndPay') AND r.started_at < p.post_at) AS cutoff
FROM p
