WITH days AS (
    SELECT o.*, season FROM {daily_overview} o JOIN {calendar_days} USING (day)
)
SELECT d.area_id, d.day, d.season, d.renewable_share, count(e.day) AS baseline_days,
       sum(e.renewable_mwh) / nullif(sum(e.total_mwh), 0) AS seasonal_share,
       100 * (d.renewable_share - seasonal_share) AS difference_pp
FROM days d
LEFT JOIN days e ON e.area_id = d.area_id AND e.season = d.season AND e.day < d.day
GROUP BY 1, 2, 3, 4
