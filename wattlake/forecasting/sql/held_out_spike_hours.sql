-- The hours on which the spike warning is tested, without its probabilities.
SELECT area_id, ts, price > baseline_mean + 3 * baseline_std AS is_spike
FROM {price_baselines}
WHERE timezone('UTC', ts)::DATE BETWEEN DATE '2025-03-31' AND DATE '2025-04-06'
