"""Day-ahead forecasts of price, wind and solar generation: baselines, training, model registry and inference."""
