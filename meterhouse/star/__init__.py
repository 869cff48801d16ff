"""Reporting star schema built from the store: a fact table, five dimensions and a tag bridge."""
