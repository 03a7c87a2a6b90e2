SELECT dataset, area_id, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(DISTINCT signal) AS signals, count(DISTINCT site_id) AS sites,
       count(DISTINCT timezone('UTC', ts)::DATE) AS days, min(ts) AS first_ts, max(ts) AS last_ts
FROM {observation_union}
WHERE area_id IS NOT NULL
GROUP BY ALL
