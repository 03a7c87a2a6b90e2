SELECT area_id, ts, r.value AS residual_mw, c.value AS consumption_mw, r.value / nullif(c.value, 0) AS residual_share
FROM {current_market} r
JOIN {current_market} c USING (area_id, ts)
WHERE r.signal = 'RESIDUAL_LOAD' AND c.signal = 'TOTAL_CONSUMPTION' AND r.value > 0.8::DOUBLE * c.value
