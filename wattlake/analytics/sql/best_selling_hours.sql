SELECT area_id, day, (row_number() OVER (PARTITION BY area_id, day ORDER BY price DESC, ts))::INT AS place,
       ts, price, avg(price) OVER (PARTITION BY area_id, day) AS day_avg_price
FROM {known_prices}
QUALIFY place <= 3
