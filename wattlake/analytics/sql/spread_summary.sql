SELECT area_id, zone, timezone('UTC', ts)::DATE AS day,
       avg(spread) AS avg_spread, min(spread) AS min_spread, max(spread) AS max_spread,
       count(*) FILTER (spread > 0) AS hours_home_cheaper, count(*) FILTER (spread < 0) AS hours_home_dearer,
       count(*) FILTER (spread = 0) AS hours_equal
FROM {fct_price_spreads}
WHERE spread IS NOT NULL
GROUP BY ALL
