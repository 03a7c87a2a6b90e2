SELECT area_id, year(day)::INT AS year, least(9, greatest(0, floor(10 * green / total)))::INT AS share_band,
       count(*) AS hours, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (price < 0) AS negative_hours
FROM (SELECT area_id, ts, sum(value) AS total, sum(if(is_renewable, value, 0)) AS green
      FROM {generation_values}
      GROUP BY ALL)
JOIN {known_prices} USING (area_id, ts)
WHERE total > 0
GROUP BY ALL
