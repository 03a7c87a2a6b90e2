WITH years AS (
    SELECT area_id, year(day)::INT AS year, sum(value) AS total_mwh,
           sum(if(is_renewable, value, 0)) AS renewable_mwh, renewable_mwh / nullif(total_mwh, 0) AS renewable_share
    FROM {generation_values}
    GROUP BY 1, 2
)
SELECT y.*, 100 * (y.renewable_share - p.renewable_share) AS change_pp
FROM years y
LEFT JOIN years p ON p.area_id = y.area_id AND p.year = y.year - 1
