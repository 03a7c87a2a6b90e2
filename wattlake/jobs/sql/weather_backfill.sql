SELECT f.* EXCLUDE (area_id)
FROM {fetched_weather_days} f
JOIN {requested_days} USING (area_id, day)
WHERE dataset = 'weather' AND pending
