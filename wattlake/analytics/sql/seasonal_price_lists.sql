-- All the prices that each row of approximate quantiles stands for.
SELECT category, year(day) AS year, season, list(value) AS prices
FROM {current_market}
WHERE category IN ('price', 'neighbour_price') AND value IS NOT NULL
GROUP BY ALL
