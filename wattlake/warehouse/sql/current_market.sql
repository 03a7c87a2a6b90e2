-- The current row of each area, signal and hour, with its catalog entry, day and season.
SELECT o.area_id, o.signal, o.ts, o.value, o.unit, o.ingested_at, c.category, c.is_renewable,
       timezone('UTC', o.ts)::DATE AS day, hour(timezone('UTC', o.ts))::INT AS hour,
       ['winter', 'spring', 'summer', 'autumn'][month(timezone('UTC', o.ts)) % 12 // 3 + 1] AS season
FROM market_observations o
LEFT JOIN signal_catalog c USING (signal)
QUALIFY row_number() OVER (
    PARTITION BY o.area_id, o.signal, o.ts ORDER BY o.ingested_at DESC, o.value DESC NULLS LAST, o.unit DESC) = 1
