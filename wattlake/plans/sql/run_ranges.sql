-- The runs that cover a day, with their range as dates and as instants.
SELECT *, timezone('UTC', first_day::TIMESTAMP) AS range_start,
       timezone('UTC', last_day + INTERVAL 86399 SECOND) AS range_end
FROM (SELECT run_id, area_id, requested_at, if(start_date IS NULL, 'daily', 'backfill') AS mode,
             coalesce(start_date, timezone('UTC', requested_at)::DATE - 1) AS first_day,
             coalesce(end_date, timezone('UTC', requested_at)::DATE) AS last_day
      FROM ingest_runs
      WHERE (start_date IS NULL) = (end_date IS NULL))
WHERE first_day <= last_day
