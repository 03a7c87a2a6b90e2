"""Data quality checks, profiles and audits for the raw lake and the response logs."""
