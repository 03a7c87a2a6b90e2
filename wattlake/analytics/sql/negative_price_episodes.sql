WITH hours AS (
    SELECT *, epoch(ts) / 3600 - row_number() OVER (PARTITION BY area_id ORDER BY ts) AS episode
    FROM {known_prices}
    WHERE price < 0
)
SELECT area_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, min(price) AS min_price,
       avg(price) AS avg_price, sum(green) AS renewable_mwh
FROM hours
LEFT JOIN (SELECT area_id, ts, sum(value) AS green FROM {current_market} WHERE is_renewable GROUP BY ALL)
    USING (area_id, ts)
GROUP BY area_id, episode
