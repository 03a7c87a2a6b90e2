SELECT area_id, season, is_working_day, hour(timezone('UTC', ts))::INT AS hour, count(*) AS hours,
       count(*) FILTER (is_spike) AS spike_hours, avg(is_spike::INT) AS spike_rate,
       avg(price - baseline_mean) FILTER (is_spike) AS avg_excess
FROM (SELECT *, timezone('UTC', ts)::DATE AS day, price > baseline_mean + 3 * baseline_std AS is_spike
      FROM {price_baselines})
JOIN {calendar_days} USING (day)
GROUP BY ALL
