-- Posts that do not follow a pay run, and finalisations that do not follow a post.
WITH r AS (
  SELECT *, lag(run_id) OVER w AS previous_run_id, lag(stage) OVER w AS previous_stage
  FROM pay_runs WHERE command = 'PipelineRun' AND status = 'Successful'
    AND stage IN ('Pay', 'CompensateAndPay', 'Post', 'Finalize')
  WINDOW w AS (PARTITION BY period_id, processing_unit ORDER BY started_at, run_id)
)
SELECT run_id, period_id, processing_unit, stage, started_at, previous_run_id, previous_stage,
       CASE stage WHEN 'Post' THEN 'Pay' ELSE 'Post' END AS missing
FROM r WHERE (stage = 'Post' AND coalesce(previous_stage NOT IN ('Pay', 'CompensateAndPay'), TRUE))
   OR (stage = 'Finalize' AND previous_stage IS DISTINCT FROM 'Post')
