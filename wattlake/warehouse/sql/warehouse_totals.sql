-- Per table and day, the rows and the sum of the absolute values of all double columns.
WITH hours(table_name, ts, doubles) AS (
    SELECT 'dim_date', timezone('UTC', day::TIMESTAMP), []::DOUBLE[] FROM {dim_date}
    UNION ALL SELECT 'stg_generation', ts, [value_mw] FROM {stg_generation}
    UNION ALL SELECT 'stg_prices', ts, [price_eur_mwh] FROM {stg_prices}
    UNION ALL SELECT 'stg_neighbour_prices', ts, [price_eur_mwh] FROM {stg_neighbour_prices}
    UNION ALL SELECT 'stg_weather', ts, [value] FROM {stg_weather}
    UNION ALL SELECT 'fct_energy_generation', ts, [generation_mw, share_of_hour] FROM {fct_energy_generation}
    UNION ALL SELECT 'fct_market_prices', ts, [price, avg_24h, avg_7d] FROM {fct_market_prices}
    UNION ALL SELECT 'fct_price_spreads', ts, [neighbour_price, home_price, spread] FROM {fct_price_spreads}
    UNION ALL SELECT 'fct_weather_features', ts, list_value(*COLUMNS('__')) FROM {fct_weather_features}
    UNION ALL SELECT 'fct_ml_features', ts, list_value(*COLUMNS('price|_mw|_lag|__|temperature'))
              FROM {fct_ml_features}
)
SELECT table_name, timezone('UTC', ts)::DATE AS day, count(*) AS row_count,
       coalesce(sum(list_sum([abs(number) FOR number IN doubles])), 0) AS value_sum
FROM hours
GROUP BY ALL
