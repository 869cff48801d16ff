"""Spark runtime utilities: session setup, shared scratch storage and file system access."""
