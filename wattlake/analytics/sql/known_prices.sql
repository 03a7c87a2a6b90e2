-- The current home prices that are not null.
SELECT area_id, ts, day, season, value AS price
FROM {current_market}
WHERE signal = 'HOME_PRICE' AND value IS NOT NULL
