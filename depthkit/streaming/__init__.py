"""Incremental ingestion of landed responses with Structured Streaming."""
