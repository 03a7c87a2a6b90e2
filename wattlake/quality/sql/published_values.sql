-- The greatest non-null value of each instant in the source's latest chunks.
SELECT area_id, signal, resolution, ts, max(value) AS value
FROM {series_decode}
SEMI JOIN {chunk_answers} USING (response_id)
WHERE value IS NOT NULL
GROUP BY ALL
