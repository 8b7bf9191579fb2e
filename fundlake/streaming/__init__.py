"""Incremental ingestion of landing report files with Structured Streaming."""
