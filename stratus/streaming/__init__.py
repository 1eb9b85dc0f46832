"""Structured Streaming jobs: file-source ingestion, windows, joins and state."""
