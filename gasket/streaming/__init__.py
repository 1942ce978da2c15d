"""Incremental ingest of the complaint and resolution feeds with Structured Streaming."""
