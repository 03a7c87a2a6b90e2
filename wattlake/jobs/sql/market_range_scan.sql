SELECT run_id, ts, value, signal, unit
FROM {chunk_pruning}
ANTI JOIN {failure_isolation} USING (run_id, signal)
JOIN {run_ranges} USING (run_id)
JOIN {chunk_answers} USING (area_id, signal, chunk_ms)
JOIN {series_decode} USING (response_id, area_id, signal, resolution)
WHERE resolution = 'hour' AND ts BETWEEN range_start AND range_end
