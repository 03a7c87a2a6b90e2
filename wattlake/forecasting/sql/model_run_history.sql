WITH newest AS (
    SELECT *, try_cast(metrics AS JSON) AS scores
    FROM model_runs
    WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY area_id, model ORDER BY trained_at DESC, model_run_id DESC) = 1
)
SELECT area_id, model, runs, failed_runs, model_run_id, trained_at, artifact_path,
       try_cast(scores -> '$.mae' AS DOUBLE) AS mae, try_cast(scores -> '$.rmse' AS DOUBLE) AS rmse
FROM (SELECT area_id, model, count(DISTINCT model_run_id) AS runs,
             count(DISTINCT model_run_id) FILTER (status != 'succeeded') AS failed_runs
      FROM model_runs
      GROUP BY ALL)
LEFT JOIN newest USING (area_id, model)
