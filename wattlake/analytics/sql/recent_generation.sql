SELECT area_id, day, signal AS source, sum(value) AS energy_mwh, count(*) AS hours
FROM {generation_values}
WHERE day BETWEEN DATE '2025-03-08' AND DATE '2025-04-06'
GROUP BY ALL
