"""Insights derived from usage records: linked systems, owners, forecasts and anomalies."""
