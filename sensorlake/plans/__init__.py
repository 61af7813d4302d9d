"""End-to-end jobs that read input tables and return DataFrames."""
