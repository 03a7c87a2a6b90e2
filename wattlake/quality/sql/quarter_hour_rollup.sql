SELECT q.*, l.value AS lake_value
FROM (SELECT area_id, signal, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS ts,
             count(*) AS quarters, avg(value) AS mean_value
      FROM {published_values}
      WHERE resolution = 'quarter-hour'
      GROUP BY ALL) q
LEFT JOIN {current_market} l USING (area_id, signal, ts)
