WITH prices AS (
    SELECT area_id, ts, price, date_trunc('month', day)::DATE AS month_start,
           avg(price) OVER (PARTITION BY area_id, date_trunc('month', day)) AS base_price
    FROM {known_prices}
)
SELECT area_id, month_start, signal AS source, sum(value) AS energy_mwh, sum(value * price) AS revenue_eur,
       revenue_eur / nullif(energy_mwh, 0) AS capture_price, max(base_price) AS base_price
FROM {generation_values}
JOIN prices USING (area_id, ts)
GROUP BY 1, 2, 3
