SELECT area_id, local_day,
       ((epoch(timezone('Europe/Berlin', (local_day + 1)::TIMESTAMP))
         - epoch(timezone('Europe/Berlin', local_day::TIMESTAMP))) / 3600)::INT AS day_hours,
       hours_seen, total_mwh, renewable_mwh / nullif(total_mwh, 0) AS renewable_share, avg_price
FROM (SELECT area_id, timezone('Europe/Berlin', ts)::DATE AS local_day, count(DISTINCT ts) AS hours_seen,
             sum(value) AS total_mwh, sum(if(is_renewable, value, 0)) AS renewable_mwh
      FROM {generation_values}
      GROUP BY ALL)
LEFT JOIN (SELECT area_id, timezone('Europe/Berlin', ts)::DATE AS local_day, avg(price) AS avg_price
           FROM {known_prices}
           GROUP BY ALL) USING (area_id, local_day)
