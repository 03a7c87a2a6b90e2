-- The days on which the price model is tested, without its predictions.
SELECT area_id, timezone('UTC', ts)::DATE AS day, count(*) AS hours,
       avg(price) AS actual_price, avg(price_lag) AS baseline_price
FROM {fct_ml_features}
WHERE day BETWEEN DATE '2025-03-31' AND DATE '2025-04-06' AND price IS NOT NULL AND price_lag IS NOT NULL
GROUP BY ALL
