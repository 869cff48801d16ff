"""Data quality checks and audits that return findings without modifying or rejecting data."""
