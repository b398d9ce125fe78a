"""Batch jobs that connect sources, operators and sinks: extract, clean, score, load, publish."""
