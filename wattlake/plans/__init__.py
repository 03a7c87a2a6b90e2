"""Ingestion planning: expand runs into days, and days into market and weather requests."""
