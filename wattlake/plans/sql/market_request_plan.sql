SELECT area_id, signal, filter_id, category, unit, is_renewable,
       if(unit = 'EUR_MWH', zone_code, grid_code) AS region_code,
       filter_id || '/' || region_code || '/index_hour.json' AS index_path
FROM market_areas, signal_catalog
