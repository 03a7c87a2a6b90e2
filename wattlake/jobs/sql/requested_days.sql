-- Each area, dataset and day that a run with both dates asks for, and whether it is still missing.
SELECT area_id, dataset, day, run_count IS NOT NULL AS pending
FROM (SELECT DISTINCT area_id, day, unnest(['market', 'weather']) AS dataset
      FROM {run_day_spine}
      WHERE mode = 'backfill')
LEFT JOIN {pending_days} USING (area_id, dataset, day)
