-- What fetching any listed site and day would bring on 2025-04-08, when the archive ends with 2025-04-03.
WITH latest AS (
    SELECT response_id, fetched_at, day
    FROM (SELECT response_id, site_id, endpoint, fetched_at,
                 unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
          FROM {validated_weather}
          WHERE reason IS NULL)
    WHERE if(endpoint = 'archive', day <= DATE '2025-04-03', day >= DATE '2025-04-03')
    QUALIFY row_number() OVER (PARTITION BY site_id, endpoint, day ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT area_id, site_id, day, ts, signal_type, value, unit, endpoint, fetched_at AS ingested_at
FROM (SELECT *, timezone('UTC', ts)::DATE AS day FROM {weather_unpivot})
JOIN latest USING (response_id, day)
JOIN weather_sites USING (site_id)
