"""Structured Streaming jobs: file-stream ingest and facility risk alerts."""
