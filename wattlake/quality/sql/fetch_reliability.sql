WITH tries AS (
    SELECT 'index' AS feed, response_id, fetched_at, status FROM index_responses
    UNION SELECT 'chunk', response_id, fetched_at, status FROM chunk_responses
    UNION SELECT 'weather', response_id, fetched_at, status FROM weather_responses
)
SELECT feed, timezone('UTC', fetched_at)::DATE AS day, count(*) AS responses,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status >= 500) AS server_errors, count(*) FILTER (status IS NULL) AS no_connection,
       responses - ok - rate_limited - server_errors - no_connection AS other_errors,
       ok / responses AS success_rate
FROM tries
GROUP BY 1, 2
