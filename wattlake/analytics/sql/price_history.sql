SELECT request_id, ts, price, avg_24h, avg_7d
FROM history_requests
JOIN (SELECT *, timezone('UTC', ts)::DATE AS day FROM {fct_market_prices}) USING (area_id)
WHERE route = 'prices' AND day BETWEEN coalesce(start_date, day) AND coalesce(end_date, day)
