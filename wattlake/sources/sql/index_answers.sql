-- The latest response to each index request of a catalog signal; `payload` is null if it failed.
SELECT area_id, signal, resolution,
       CASE WHEN status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS payload
FROM index_responses
JOIN signal_catalog USING (filter_id)
QUALIFY row_number() OVER (
    PARTITION BY area_id, filter_id, resolution ORDER BY fetched_at DESC, response_id DESC) = 1
