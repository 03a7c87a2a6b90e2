WITH tries AS (
    SELECT area_id, filter_id, resolution, chunk_ms,
           list(response_id ORDER BY fetched_at, response_id) AS ids,
           list(status ORDER BY fetched_at, response_id) AS statuses,
           list(status IS NULL OR status = 429 OR status >= 500 ORDER BY fetched_at, response_id) AS transient
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM chunk_responses)
    GROUP BY ALL
)
SELECT area_id, filter_id, resolution, chunk_ms,
       CASE WHEN len(ids) = 1 OR NOT transient[1] THEN 1
            WHEN len(ids) = 2 OR NOT transient[2] THEN 2 ELSE 3 END AS attempts,
       ids[attempts] AS response_id, statuses[attempts] AS status,
       if(status = 200, 'ok', 'failed') AS outcome,
       if(attempts > 1, if(statuses[1] = 429, 5, 1), 0)
           + if(attempts > 2, if(statuses[2] = 429, 10, 2), 0) AS wait_seconds
FROM tries
