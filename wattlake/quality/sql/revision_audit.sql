WITH hours AS (
    SELECT area_id, signal, count(*) AS versions,
           first(value ORDER BY ingested_at) AS earliest, last(value ORDER BY ingested_at) AS latest,
           (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) // 1000000 AS delay
    FROM (SELECT area_id, signal, ts, ingested_at, max(value) AS value FROM market_observations GROUP BY ALL)
    GROUP BY area_id, signal, ts
)
SELECT area_id, signal, count(*) AS hours, count(*) FILTER (versions > 1) AS reloaded,
       count(latest) FILTER (earliest IS NULL) AS filled, count(earliest) FILTER (latest IS NULL) AS erased,
       count(*) FILTER (earliest != latest) AS changed,
       avg(abs(latest - earliest)) FILTER (earliest != latest) AS mean_abs_change,
       max(delay) FILTER (earliest != latest) AS max_delay_seconds
FROM hours
GROUP BY area_id, signal
