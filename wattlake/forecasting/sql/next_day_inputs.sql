-- The main inputs of the outlook for 2025-04-09, after the morning's increment.
WITH prices AS MATERIALIZED (
    SELECT area_id, ts, value FROM {current_market}
    WHERE signal = 'HOME_PRICE' AND day BETWEEN DATE '2025-04-02' AND DATE '2025-04-06'
    UNION ALL
    SELECT area_id, ts, value FROM {market_daily_increment} WHERE signal = 'HOME_PRICE'
), weather AS (
    SELECT area_id, ts, max(value) FILTER (signal_type = 'wind_speed_100m' AND slot = 'wind_a') AS wind_speed,
           max(value) FILTER (signal_type = 'shortwave_radiation' AND slot = 'solar_a') AS radiation
    FROM {fetched_weather_days} JOIN weather_sites USING (area_id, site_id)
    GROUP BY ALL
), hours AS (
    SELECT area_id, TIMESTAMPTZ '2025-04-09 00:00:00+00' + to_hours(unnest(range(24))) AS ts FROM market_areas
)
SELECT h.area_id, h.ts, eve.value AS price_lag,
       (SELECT avg(value) FROM prices WHERE prices.area_id = h.area_id) AS price_7d, wind_speed, radiation
FROM hours h
LEFT JOIN weather w ON w.area_id = h.area_id AND w.ts = h.ts
LEFT JOIN prices eve ON eve.area_id = h.area_id AND epoch(eve.ts) = epoch(h.ts) - 86400
