SELECT area_id, signal, timezone('UTC', ts)::DATE AS day, count(*) AS source_hours,
       count(*) FILTER (abs(s.value - l.value) <= 0.001) AS matching,
       count(*) FILTER (abs(s.value - l.value) > 0.001) AS differing,
       count(*) FILTER (l.value IS NULL) AS missing
FROM {published_values} s
LEFT JOIN {current_market} l USING (area_id, signal, ts)
WHERE resolution = 'hour'
GROUP BY ALL
