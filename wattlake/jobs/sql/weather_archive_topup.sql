WITH previous AS MATERIALIZED (
    SELECT *, timezone('UTC', ts)::DATE AS day FROM {stg_weather}
), due AS MATERIALIZED (
    SELECT DISTINCT site_id, day FROM previous JOIN weather_sites USING (site_id)
    WHERE endpoint = 'forecast' AND day <= DATE '2025-04-03'
), best AS (
    FROM (SELECT *, timezone('UTC', ts)::DATE AS day FROM weather_observations
          UNION ALL BY NAME FROM {fetched_weather_days} WHERE endpoint = 'archive')
    JOIN due USING (site_id, day)
    QUALIFY row_number() OVER (
        PARTITION BY site_id, signal_type, ts
        ORDER BY value IS NULL, endpoint != 'archive', ingested_at DESC, value DESC, unit DESC NULLS LAST) = 1
)
SELECT site_id, signal_type, ts, best.value, best.unit, best.endpoint,
       previous.value AS previous_value, previous.endpoint AS previous_endpoint
FROM best
LEFT JOIN previous USING (site_id, signal_type, ts)
