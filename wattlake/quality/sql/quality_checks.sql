WITH counts(dataset, check_name, violations) AS (
    SELECT 'market', 'value_not_null', count(*) FROM market_observations WHERE value IS NULL
    UNION ALL SELECT 'market', 'key_unique', count(*)
        FROM (SELECT 1 FROM market_observations GROUP BY area_id, signal, ts HAVING count(*) > 1)
    UNION ALL SELECT 'market', 'signal_accepted', count(*)
        FROM market_observations ANTI JOIN signal_catalog USING (signal)
    UNION ALL SELECT 'market', 'unit_accepted', count(*)
        FROM market_observations o JOIN signal_catalog c USING (signal) WHERE o.unit != c.unit
    UNION ALL SELECT 'weather', 'value_not_null', count(*) FROM weather_observations WHERE value IS NULL
    UNION ALL SELECT 'weather', 'unit_not_null', count(*) FROM weather_observations WHERE unit IS NULL
    UNION ALL SELECT 'weather', 'key_unique', count(*)
        FROM (SELECT 1 FROM weather_observations GROUP BY site_id, signal_type, ts HAVING count(*) > 1)
    UNION ALL SELECT 'weather', 'site_accepted', count(*)
        FROM weather_observations ANTI JOIN weather_sites USING (site_id)
    UNION ALL SELECT 'weather', 'signal_accepted', count(*) FROM weather_observations WHERE signal_type NOT IN (
        'wind_speed_100m', 'wind_direction_100m', 'shortwave_radiation', 'cloud_cover', 'temperature_2m')
)
SELECT *, violations = 0 AS passed FROM counts
