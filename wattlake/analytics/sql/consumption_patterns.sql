SELECT *, (dense_rank() OVER (PARTITION BY area_id, season, is_working_day ORDER BY avg_mw DESC))::INT AS peak_rank
FROM (SELECT area_id, season, is_working_day, hour, count(*) AS hours, avg(value) AS avg_mw, max(value) AS max_mw
      FROM {current_market}
      JOIN {calendar_days} USING (day, season)
      WHERE signal = 'TOTAL_CONSUMPTION' AND value IS NOT NULL
      GROUP BY ALL)
