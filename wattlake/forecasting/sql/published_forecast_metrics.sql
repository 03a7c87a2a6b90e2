WITH market AS (
    FROM {current_market}
), actuals AS (
    SELECT area_id, ts, 'FORECAST_' || signal AS signal, value AS actual
    FROM market WHERE signal IN ('WIND_ONSHORE', 'WIND_OFFSHORE', 'SOLAR')
    UNION ALL
    SELECT area_id, ts, 'FORECAST_WIND_SOLAR', sum(value)
    FROM market WHERE signal IN ('WIND_ONSHORE', 'WIND_OFFSHORE', 'SOLAR')
    GROUP BY area_id, ts HAVING count(value) = 3
    UNION ALL
    SELECT area_id, ts, 'FORECAST_TOTAL', sum(value)
    FROM (SELECT *, count(DISTINCT signal) OVER (PARTITION BY area_id) AS sources
          FROM market WHERE category = 'generation')
    GROUP BY area_id, ts, sources HAVING count(value) = sources
)
SELECT area_id, signal, count(*) AS hours, avg(value - actual) AS bias, avg(abs(value - actual)) AS mae,
       sqrt(avg((value - actual) ^ 2)) AS rmse,
       if(min(actual) < max(actual), 1 - sum((value - actual) ^ 2) / regr_sxx(value, actual), NULL) AS r2
FROM market
JOIN actuals USING (area_id, ts, signal)
WHERE value IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL
