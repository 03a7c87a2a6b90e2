SELECT f.*
FROM {fetched_market_days} f
JOIN {requested_days} USING (area_id, day)
WHERE dataset = 'market' AND pending
