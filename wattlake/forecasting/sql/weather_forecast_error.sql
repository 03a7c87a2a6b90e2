WITH truths AS (
    SELECT site_id, signal_type, ts, last(value ORDER BY ingested_at, value) AS truth
    FROM weather_observations WHERE endpoint = 'archive' AND value IS NOT NULL GROUP BY ALL
), forecasts AS (
    SELECT site_id, signal_type, ts, ingested_at, max(value) AS value
    FROM weather_observations WHERE endpoint = 'forecast' AND value IS NOT NULL GROUP BY ALL
), errors AS (
    SELECT site_id, signal_type, abs(value - truth) AS distance,
           greatest(0, timezone('UTC', ts)::DATE - timezone('UTC', ingested_at)::DATE)::INT AS lead_days,
           if(signal_type = 'wind_direction_100m', 180 - abs(distance % 360 - 180), distance) AS error
    FROM forecasts JOIN truths USING (site_id, signal_type, ts)
)
SELECT site_id, signal_type, lead_days, count(*) AS forecasts, avg(error) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY ALL
