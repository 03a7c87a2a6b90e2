SELECT area_id, ts, price, avg_24h, avg_7d,
       EXISTS (SELECT 1 FROM market_observations n
               WHERE n.signal = 'HOME_PRICE' AND n.ingested_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
                 AND n.area_id = p.area_id AND epoch(p.ts) - epoch(n.ts) BETWEEN 0 AND 604799) AS affected
FROM {fct_market_prices} p
