"""Warehouse readers and writers: named sources, CSV files and SQL databases."""
