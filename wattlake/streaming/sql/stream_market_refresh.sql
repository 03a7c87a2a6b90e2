SELECT area_id, signal, ts, value, unit, ingested_at
FROM {series_decode}
JOIN (SELECT DISTINCT response_id, fetched_at AS ingested_at FROM chunk_responses) USING (response_id)
WHERE resolution = 'hour'
QUALIFY row_number() OVER (PARTITION BY area_id, signal, ts ORDER BY ingested_at DESC, value DESC NULLS LAST) = 1
