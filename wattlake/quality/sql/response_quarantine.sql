SELECT feed, response_id, fetched_at, status,
       CASE WHEN status IS NULL THEN 'no_connection' WHEN status != 200 THEN 'http_error'
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'not_json' END AS reason
FROM (SELECT 'index' AS feed, * FROM index_responses UNION BY NAME SELECT 'chunk' AS feed, * FROM chunk_responses)
WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather', response_id, fetched_at, status, reason
FROM {validated_weather}
WHERE reason IS NOT NULL
