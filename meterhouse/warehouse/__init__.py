"""Warehouse storage: staging tables, the record and tag store, and table maintenance."""
