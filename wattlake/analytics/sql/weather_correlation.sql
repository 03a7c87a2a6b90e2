WITH pairings(signal_type, signal) AS (
    VALUES ('wind_speed_100m', 'WIND_ONSHORE'), ('shortwave_radiation', 'SOLAR'), ('cloud_cover', 'SOLAR'),
           ('temperature_2m', 'TOTAL_CONSUMPTION')
)
SELECT site_id, signal_type, signal, count(*) AS hours,
       if(min(w.value) < max(w.value) AND min(m.value) < max(m.value), corr(m.value, w.value), NULL) AS correlation,
       if(min(w.value) < max(w.value), regr_slope(m.value, w.value), NULL) AS slope
FROM {stg_weather} w
JOIN weather_sites USING (site_id)
JOIN pairings USING (signal_type)
JOIN {current_market} m USING (area_id, signal, ts)
WHERE w.value IS NOT NULL AND m.value IS NOT NULL
GROUP BY ALL
