SELECT 'market' AS dataset, area_id, NULL::BIGINT AS site_id, signal, ts, value, unit, ingested_at
FROM market_observations
UNION ALL
SELECT 'weather', area_id, site_id, signal_type, ts, value, unit, ingested_at
FROM weather_observations
LEFT JOIN weather_sites USING (site_id)
