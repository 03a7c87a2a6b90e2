"""Ingestion and maintenance jobs for the raw lake, and orchestration of the daily pipeline."""
