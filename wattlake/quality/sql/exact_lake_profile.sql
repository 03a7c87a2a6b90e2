-- The true numbers that the approximate lake profile estimates.
SELECT dataset, year(timezone('UTC', ts)) AS year, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(DISTINCT (area_id, site_id, signal)) AS series,
       count(DISTINCT (area_id, site_id, signal, ts)) AS observations
FROM {observation_union}
GROUP BY ALL
