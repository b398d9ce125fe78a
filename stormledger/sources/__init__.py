"""Readers and writers for tables, layers, CSV files, databases and the forecast service."""
