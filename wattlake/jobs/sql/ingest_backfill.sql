WITH obtained AS (
    SELECT area_id, 'market' AS dataset, day, count(*) AS n, count(DISTINCT signal) AS series
    FROM {fetched_market_days} GROUP BY ALL
    UNION ALL
    SELECT area_id, 'weather', day, count(*), count(DISTINCT site_id) FROM {fetched_weather_days} GROUP BY ALL
), offered AS (
    SELECT area_id, 'market' AS dataset, count(*) AS expected
    FROM {index_answers} WHERE resolution = 'hour' GROUP BY ALL
    UNION ALL
    SELECT area_id, 'weather', count(*) FROM weather_sites GROUP BY ALL
)
SELECT area_id, dataset, day,
       CASE WHEN NOT pending THEN 'skipped' WHEN n IS NULL THEN 'failed'
            WHEN series < expected THEN 'partial' ELSE 'written' END AS status,
       if(pending, coalesce(n, 0), 0) AS row_count
FROM {requested_days}
LEFT JOIN obtained USING (area_id, dataset, day)
LEFT JOIN offered USING (area_id, dataset)
