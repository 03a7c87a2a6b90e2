FROM {daily_overview}
