-- The days that are clustered by their shape, with their 24 loads.
SELECT area_id, day, list(value ORDER BY ts) AS loads
FROM {current_market}
WHERE signal = 'TOTAL_CONSUMPTION' AND value > 0
GROUP BY ALL
HAVING count(*) = 24
