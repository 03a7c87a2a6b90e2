SELECT area_id, signal, ts, value, unit, ingested_at
FROM (FROM market_observations UNION ALL BY NAME FROM {fetched_market_days})
WHERE timezone('UTC', ts)::DATE IN (DATE '2025-04-07', DATE '2025-04-08')
QUALIFY row_number() OVER (
    PARTITION BY area_id, signal, ts ORDER BY ingested_at DESC, value DESC NULLS LAST, unit DESC) = 1
