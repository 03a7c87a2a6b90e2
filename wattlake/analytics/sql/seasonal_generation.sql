SELECT area_id, month(day)::INT AS month, signal AS source, count(*) AS hours,
       count(DISTINCT year(day)) AS years, avg(value) AS avg_mw
FROM {generation_values}
GROUP BY ALL
