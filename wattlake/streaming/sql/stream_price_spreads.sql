FROM {fct_price_spreads}
