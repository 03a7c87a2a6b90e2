WITH ranges AS (
    SELECT *, timezone('UTC', timezone('UTC', requested_at) - INTERVAL 5 DAY) AS cutoff FROM {run_ranges}
), pieces AS (
    SELECT run_id, area_id, 'archive' AS endpoint, range_start,
           if(range_end < cutoff, range_end, cutoff - INTERVAL 1 SECOND) AS range_end
    FROM ranges WHERE range_start < cutoff
    UNION ALL
    SELECT run_id, area_id, 'forecast', greatest(range_start, cutoff), range_end
    FROM ranges WHERE range_end >= cutoff
)
SELECT run_id, site_id, endpoint, range_start, range_end,
       timezone('UTC', range_start)::DATE AS start_date, timezone('UTC', range_end)::DATE AS end_date,
       latitude, longitude,
       'wind_speed_100m,wind_direction_100m,shortwave_radiation,cloud_cover,temperature_2m' AS variables
FROM pieces
JOIN weather_sites USING (area_id)
