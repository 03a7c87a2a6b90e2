WITH listed AS (
    SELECT DISTINCT area_id, signal, resolution, try_cast(entry AS BIGINT) AS chunk_ms
    FROM (SELECT area_id, signal, resolution, unnest(json_extract(payload, '$.timestamps[*]')) AS entry
          FROM {index_answers})
    WHERE json_type(entry) IN ('BIGINT', 'UBIGINT')
)
SELECT *, timezone('UTC', epoch_ms(chunk_ms)) AS chunk_start,
       lead(chunk_ms) OVER (PARTITION BY area_id, signal, resolution ORDER BY chunk_ms) AS next_chunk_ms
FROM listed
