SELECT site_id, signal_type, ts, endpoint, value, unit, ingested_at
FROM (FROM weather_observations UNION ALL BY NAME FROM {fetched_weather_days})
WHERE timezone('UTC', ts)::DATE IN (DATE '2025-04-07', DATE '2025-04-08')
QUALIFY row_number() OVER (
    PARTITION BY site_id, signal_type, ts, endpoint
    ORDER BY ingested_at DESC, value DESC NULLS LAST, unit DESC NULLS LAST) = 1
