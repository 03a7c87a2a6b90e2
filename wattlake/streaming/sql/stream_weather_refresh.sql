SELECT site_id, signal_type, ts, value, unit, endpoint, fetched_at
FROM {weather_unpivot}
JOIN (SELECT DISTINCT response_id, fetched_at FROM weather_responses) USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY site_id, signal_type, ts
    ORDER BY value IS NULL, endpoint != 'archive', fetched_at DESC, value DESC, unit DESC NULLS LAST) = 1
