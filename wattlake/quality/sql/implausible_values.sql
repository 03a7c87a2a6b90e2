WITH limits(signal_type, low, high) AS (
    VALUES ('wind_speed_100m', 0, 400), ('wind_direction_100m', 0, 360), ('shortwave_radiation', 0, 1400),
           ('cloud_cover', 0, 100), ('temperature_2m', -90, 60)
)
SELECT 'market' AS dataset, area_id, NULL::BIGINT AS site_id, signal, ts, value, 0::DOUBLE AS broken_limit
FROM {current_market}
WHERE value < 0 AND (category = 'generation' OR signal = 'TOTAL_CONSUMPTION')
UNION ALL
SELECT 'weather', area_id, site_id, signal_type, ts, value, if(value < low, low, high)
FROM {stg_weather}
JOIN weather_sites USING (site_id)
JOIN limits USING (signal_type)
WHERE value NOT BETWEEN low AND high
