SELECT run_id, signal, chunk_ms, chunk_ms < epoch_ms(range_start) AS starts_early
FROM {run_ranges}
JOIN {chunk_index_scan} USING (area_id)
WHERE resolution = 'hour' AND chunk_ms <= epoch_ms(range_end)
QUALIFY chunk_ms >= coalesce(
    max(chunk_ms) FILTER (chunk_ms <= epoch_ms(range_start)) OVER (PARTITION BY run_id, signal), chunk_ms)
