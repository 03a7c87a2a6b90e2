-- What the weekly training reports apart from the models' own errors.
WITH hours AS (
    SELECT area_id, timezone('UTC', ts)::DATE AS day, day BETWEEN DATE '2025-03-31' AND DATE '2025-04-06' AS held_out,
           unnest(['price', 'wind', 'solar']) AS model, unnest([price, wind_mw, solar_mw]) AS actual,
           unnest([price_lag, wind_lag, solar_lag]) AS baseline
    FROM {fct_ml_features}
)
SELECT area_id, model, count(actual) FILTER (day < DATE '2025-03-31') AS train_hours,
       count(actual - baseline) FILTER (held_out) AS test_hours,
       avg(abs(actual - baseline)) FILTER (held_out) AS baseline_mae
FROM hours
GROUP BY ALL
HAVING test_hours > 0
