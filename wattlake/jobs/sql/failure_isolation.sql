WITH series AS (
    SELECT area_id, signal, payload IS NULL AS failed, count(chunk_ms) AS listed
    FROM {index_answers}
    LEFT JOIN {chunk_index_scan} USING (area_id, signal, resolution)
    WHERE resolution = 'hour'
    GROUP BY ALL
), broken AS (
    SELECT run_id, signal, count(*) AS chunks
    FROM {chunk_pruning}
    JOIN ingest_runs USING (run_id)
    ANTI JOIN (FROM {chunk_answers} WHERE sound AND resolution = 'hour') USING (area_id, signal, chunk_ms)
    GROUP BY ALL
)
SELECT run_id, signal,
       CASE WHEN failed IS NULL THEN 'index_absent' WHEN failed THEN 'index_failed'
            WHEN listed = 0 THEN 'index_empty' WHEN chunks > 0 THEN 'chunk_failed' END AS reason,
       coalesce(chunks, 0) AS failed_chunks
FROM (SELECT run_id, area_id, signal FROM {run_ranges}, signal_catalog)
LEFT JOIN series USING (area_id, signal)
LEFT JOIN broken USING (run_id, signal)
WHERE reason IS NOT NULL
