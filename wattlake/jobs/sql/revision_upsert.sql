WITH sides AS (
    SELECT area_id, signal, ts,
           CASE WHEN max(ingested_at) < TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 'kept'
                WHEN min(ingested_at) >= TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 'inserted'
                ELSE 'updated' END AS action
    FROM market_observations
    GROUP BY ALL
)
SELECT area_id, signal, ts, value, unit, ingested_at, action
FROM {current_market}
JOIN sides USING (area_id, signal, ts)
