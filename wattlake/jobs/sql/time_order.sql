SELECT row_number() OVER (ORDER BY ts, area_id, signal, ingested_at, value NULLS FIRST, unit) AS row_no,
       ts, area_id, signal, value, unit, ingested_at
FROM market_observations
