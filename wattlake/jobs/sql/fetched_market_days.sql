-- What fetching any area and day would bring: the rows of the signals none of whose needed chunks fails.
WITH pairs AS (
    SELECT d.*, a.chunk_ms, a.fetched_at AS ingested_at, timezone('UTC', d.ts)::DATE AS day
    FROM {series_decode} d
    JOIN {chunk_answers} a USING (response_id)
    WHERE d.resolution = 'hour'
), needed AS (
    SELECT area_id, signal, day, chunk_ms
    FROM (SELECT DISTINCT area_id, signal, resolution, day FROM pairs)
    JOIN {chunk_index_scan} USING (area_id, signal, resolution)
    LEFT JOIN {chunk_answers} USING (area_id, signal, resolution, chunk_ms)
    WHERE chunk_ms <= epoch_ms(day) + 86399000 AND coalesce(next_chunk_ms > epoch_ms(day), true)
    QUALIFY bool_and(coalesce(sound, false)) OVER (PARTITION BY area_id, signal, day)
)
SELECT area_id, day, ts, value, signal, unit, ingested_at
FROM pairs
JOIN needed USING (area_id, signal, day, chunk_ms)
