"""Feeds, layer tables, CSV files and the catalog model."""
