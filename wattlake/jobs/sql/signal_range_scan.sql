WITH needed AS (
    SELECT response_id
    FROM {chunk_index_scan}
    LEFT JOIN {chunk_answers} USING (area_id, signal, resolution, chunk_ms)
    WHERE signal = 'SOLAR' AND chunk_ms <= epoch_ms(TIMESTAMP '2025-04-07 22:00:00')
      AND coalesce(next_chunk_ms > epoch_ms(TIMESTAMP '2025-04-06 22:00:00'), true)
    QUALIFY bool_and(coalesce(sound, false)) OVER (PARTITION BY area_id, resolution)
)
SELECT area_id, resolution, ts, value, signal, unit
FROM {series_decode}
JOIN needed USING (response_id)
WHERE timezone('UTC', ts) BETWEEN TIMESTAMP '2025-04-06 22:00:00' AND TIMESTAMP '2025-04-07 22:00:00'
