WITH market AS (
    SELECT area_id, signal, max(ts) AS last_ts FROM {current_market}
    WHERE value IS NOT NULL AND ts <= TIMESTAMPTZ '2025-04-08 00:00:00+00' GROUP BY ALL
), weather AS (
    SELECT site_id, signal_type, max(ts) AS last_ts FROM weather_observations
    WHERE value IS NOT NULL AND ts <= TIMESTAMPTZ '2025-04-08 00:00:00+00' GROUP BY ALL
), newest AS (
    SELECT 'market' AS dataset, area_id, signal AS series, last_ts
    FROM (SELECT area_id, signal FROM market_areas, signal_catalog)
    LEFT JOIN market USING (area_id, signal)
    UNION ALL
    SELECT 'weather', area_id, signal_type || '__' || slot, last_ts
    FROM (SELECT *, unnest(['wind_speed_100m', 'wind_direction_100m', 'shortwave_radiation', 'cloud_cover',
                            'temperature_2m']) AS signal_type FROM weather_sites)
    LEFT JOIN weather USING (site_id, signal_type)
)
SELECT *, (epoch_ms(DATE '2025-04-08') - epoch_ms(last_ts)) // 3600000 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'fail'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM newest
