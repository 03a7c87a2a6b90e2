WITH answers AS (
    SELECT site_id, endpoint, start_date, end_date, last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM weather_responses
    GROUP BY ALL
)
SELECT run_id, ts, site_id, signal_type, value, unit, endpoint
FROM {weather_request_plan}
JOIN answers USING (site_id, endpoint, start_date, end_date)
JOIN {weather_unpivot} USING (response_id, site_id, endpoint)
