"""Structured Streaming jobs: file ingestion and change data capture."""
