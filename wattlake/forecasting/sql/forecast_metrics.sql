WITH days AS (
    SELECT area_id, day, avg(price) AS price FROM {known_prices} GROUP BY ALL
), scored AS (
    SELECT a.area_id, if(a.day - p.day = 1, 'previous_day', 'previous_week') AS forecaster,
           a.price AS actual, p.price - a.price AS error, p.price - y.price AS foreseen, a.price - y.price AS seen
    FROM days a
    JOIN days y ON y.area_id = a.area_id AND y.day = a.day - 1
    JOIN days p ON p.area_id = a.area_id AND a.day - p.day IN (1, 7)
)
SELECT area_id, forecaster, count(*) AS days, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       100 * avg(abs(error / actual)) FILTER (abs(actual) >= 1e-6) AS mape,
       avg((if(abs(foreseen) < 1e-6, 0, sign(foreseen)) = if(abs(seen) < 1e-6, 0, sign(seen)))::INT)
           AS directional_accuracy
FROM scored
GROUP BY ALL
