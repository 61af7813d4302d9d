"""Sinks: partitioned Parquet tables and per-topic CSV files."""
