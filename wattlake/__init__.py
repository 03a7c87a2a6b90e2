"""Electricity-market and weather ingestion, warehousing, analytics and forecasting on Spark."""

__version__ = "0.1.0"
