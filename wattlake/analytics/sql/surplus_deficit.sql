WITH market AS (
    FROM {current_market}
), renewables AS (
    SELECT area_id, ts, sum(value) AS renewable_mw
    FROM market
    JOIN (SELECT area_id, count(DISTINCT signal) AS sources FROM market WHERE is_renewable GROUP BY ALL) USING (area_id)
    WHERE is_renewable
    GROUP BY area_id, ts, sources
    HAVING count(value) = sources
)
SELECT area_id, ts, renewable_mw, c.value AS consumption_mw, renewable_mw - c.value AS balance_mw,
       CASE WHEN balance_mw > 0 THEN 'surplus' WHEN balance_mw IS NOT NULL THEN 'deficit' END AS state,
       r.value > 0.8::DOUBLE * c.value AS stressed
FROM (FROM market WHERE signal = 'TOTAL_CONSUMPTION') c
LEFT JOIN (FROM market WHERE signal = 'RESIDUAL_LOAD') r USING (area_id, ts)
LEFT JOIN renewables USING (area_id, ts)
