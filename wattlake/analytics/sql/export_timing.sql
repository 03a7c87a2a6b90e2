WITH best AS (
    SELECT *, timezone('UTC', ts)::DATE AS day, hour(timezone('UTC', ts))::INT AS hour
    FROM {fct_price_spreads}
    WHERE spread > 0
    QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY neighbour_price DESC, zone) = 1
)
SELECT area_id, season, hour, zone, count(*) AS best_hours, avg(spread) AS avg_spread,
       count(*) / sum(count(*)) OVER (PARTITION BY area_id, season, hour) AS best_share
FROM best
JOIN {calendar_days} USING (day)
GROUP BY area_id, season, hour, zone
