FROM {price_baselines}
WHERE price > baseline_mean + 3 * baseline_std
