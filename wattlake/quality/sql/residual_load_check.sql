SELECT *, published_mw - derived_mw AS difference_mw
FROM (SELECT area_id, ts, max(value) FILTER (signal = 'RESIDUAL_LOAD') AS published_mw,
             max(value) FILTER (signal = 'TOTAL_CONSUMPTION') - max(value) FILTER (signal = 'WIND_ONSHORE')
                 - max(value) FILTER (signal = 'WIND_OFFSHORE') - max(value) FILTER (signal = 'SOLAR') AS derived_mw
      FROM {current_market}
      GROUP BY ALL)
WHERE abs(difference_mw) > 1
