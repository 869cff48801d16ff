"""Meterhouse: a cloud cost and usage warehouse that runs on Spark."""

__version__ = "0.1.0"
