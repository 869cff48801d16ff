"""Data sources for charges: Parquet tables, CSV exports and the billing service."""
