SELECT area_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, sum(residual_mw) AS residual_mwh,
       max(residual_mw) AS peak_residual_mw, avg(price) AS avg_price
FROM (SELECT *, epoch(ts) / 3600 - row_number() OVER (PARTITION BY area_id ORDER BY ts) AS episode
      FROM {stream_grid_stress})
LEFT JOIN {known_prices} USING (area_id, ts)
GROUP BY area_id, episode
