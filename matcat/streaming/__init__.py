"""Incremental forms of the ingest and landing jobs on Structured Streaming."""
