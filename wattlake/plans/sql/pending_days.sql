WITH stored AS (
    SELECT area_id, 'market' AS dataset, timezone('UTC', ts)::DATE AS day FROM market_observations
    UNION
    SELECT area_id, 'weather', timezone('UTC', ts)::DATE
    FROM weather_observations JOIN weather_sites USING (site_id)
)
SELECT area_id, dataset, day, count(*) AS run_count
FROM (SELECT area_id, day, unnest(['market', 'weather']) AS dataset FROM {run_day_spine})
ANTI JOIN stored USING (area_id, dataset, day)
GROUP BY ALL
