-- Each priced hour with the count, mean and deviation of the 168 hours before it.
SELECT area_id, ts, price, count(*) OVER week AS baseline_hours,
       if(min(price) OVER week = max(price) OVER week, max(price) OVER week, avg(price) OVER week) AS baseline_mean,
       stddev_samp(price) OVER week AS baseline_std
FROM {known_prices}
WINDOW week AS (PARTITION BY area_id ORDER BY epoch(ts) RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_hours >= 24
