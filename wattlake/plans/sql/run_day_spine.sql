SELECT run_id, midnight::DATE AS day, area_id, mode, timezone('UTC', midnight) AS day_start,
       timezone('UTC', midnight + INTERVAL 86399 SECOND) AS day_end
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS midnight FROM {run_ranges})
