"""Streaming: incremental drop ingest and dimension refresh."""
