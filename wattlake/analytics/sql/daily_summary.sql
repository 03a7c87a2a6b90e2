SELECT area_id, day, source, energy_mwh, energy_mwh / nullif(total_mwh, 0) AS share,
       total_mwh, renewable_share, avg_price
FROM (SELECT area_id, day, signal AS source, sum(value) AS energy_mwh FROM {generation_values} GROUP BY ALL)
JOIN {daily_overview} USING (area_id, day)
