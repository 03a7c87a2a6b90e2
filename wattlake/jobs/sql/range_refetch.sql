WITH fetched AS MATERIALIZED (
    FROM (SELECT 'market' AS dataset, area_id, day, signal AS series, ts, value FROM {fetched_market_days}
          UNION ALL
          SELECT 'weather', area_id, day, concat_ws('/', site_id, endpoint, signal_type), ts, value
          FROM {fetched_weather_days})
    SEMI JOIN {requested_days} USING (area_id, dataset, day)
), stored AS MATERIALIZED (
    SELECT 'market' AS dataset, area_id, timezone('UTC', ts)::DATE AS day, signal AS series, ts, value
    FROM market_observations
    UNION ALL
    SELECT 'weather', area_id, timezone('UTC', ts)::DATE, concat_ws('/', site_id, endpoint, signal_type), ts, value
    FROM weather_observations JOIN weather_sites USING (site_id)
), fates AS (
    SELECT *, 'fetched' AS fate FROM fetched
    UNION ALL SELECT *, 'replaced' FROM stored SEMI JOIN fetched USING (dataset, area_id, series, ts)
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN fetched USING (dataset, area_id, series, ts)
)
SELECT area_id, dataset, day,
       count(*) FILTER (fate = 'fetched') AS fetched_rows, count(*) FILTER (fate = 'replaced') AS replaced_rows,
       count(*) FILTER (fate != 'replaced') AS row_count,
       count(*) FILTER (fate != 'replaced' AND value IS NULL) AS null_values,
       coalesce(sum(abs(value)) FILTER (fate != 'replaced'), 0) AS value_sum
FROM {requested_days}
LEFT JOIN fates USING (area_id, dataset, day)
GROUP BY ALL
