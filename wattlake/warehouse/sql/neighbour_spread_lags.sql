SELECT h.area_id, h.ts,
       max(spread) FILTER (zone = 'NEIGHBOUR_N') AS spread_lag_n,
       max(spread) FILTER (zone = 'NEIGHBOUR_NE') AS spread_lag_ne,
       max(spread) FILTER (zone = 'NEIGHBOUR_E') AS spread_lag_e,
       max(spread) FILTER (zone = 'NEIGHBOUR_SE') AS spread_lag_se,
       max(spread) FILTER (zone = 'NEIGHBOUR_S') AS spread_lag_s,
       max(spread) FILTER (zone = 'NEIGHBOUR_SW') AS spread_lag_sw,
       max(spread) FILTER (zone = 'NEIGHBOUR_W') AS spread_lag_w,
       max(spread) FILTER (zone = 'NEIGHBOUR_NW') AS spread_lag_nw
FROM (SELECT DISTINCT area_id, ts FROM {current_market} WHERE category IS NOT NULL) h
LEFT JOIN {fct_price_spreads} s ON s.area_id = h.area_id AND epoch(s.ts) = epoch(h.ts) - 86400
GROUP BY ALL
