-- The latest response to each chunk request of a catalog signal.
SELECT area_id, signal, resolution, chunk_ms, response_id, fetched_at, status, body,
       coalesce(status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS sound
FROM chunk_responses
JOIN signal_catalog USING (filter_id)
QUALIFY row_number() OVER (
    PARTITION BY area_id, filter_id, resolution, chunk_ms ORDER BY fetched_at DESC, response_id DESC) = 1
