"""Structured Streaming forms of list-delivery ingestion and training-log monitoring."""
