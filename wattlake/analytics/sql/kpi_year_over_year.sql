WITH months AS (
    SELECT area_id, date_trunc('month', day)::DATE AS month_start,
           avg(value) FILTER (signal = 'TOTAL_CONSUMPTION') AS avg_load_mw,
           avg(value) FILTER (signal = 'HOME_PRICE') AS avg_price,
           sum(if(is_renewable, value, 0)) / nullif(sum(value) FILTER (category = 'generation'), 0) AS renewable_share
    FROM {current_market}
    WHERE value IS NOT NULL AND (category = 'generation' OR signal IN ('HOME_PRICE', 'TOTAL_CONSUMPTION'))
    GROUP BY ALL
)
SELECT m.*, p.avg_load_mw AS prior_avg_load_mw, p.avg_price AS prior_avg_price,
       p.renewable_share AS prior_renewable_share
FROM months m
LEFT JOIN months p ON p.area_id = m.area_id AND p.month_start = m.month_start - INTERVAL 12 MONTH
