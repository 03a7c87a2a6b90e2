SELECT area_id, day, count(*) OVER same_day AS hours, avg(price) OVER same_day AS avg_price,
       avg(price) OVER (PARTITION BY area_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING) AS avg_7d
FROM {known_prices}
WINDOW same_day AS (PARTITION BY area_id, day)
QUALIFY day BETWEEN DATE '2025-03-08' AND DATE '2025-04-06' AND row_number() OVER same_day = 1
