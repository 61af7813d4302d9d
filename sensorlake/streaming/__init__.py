"""Incremental ingest of newly listed recordings with Structured Streaming."""
