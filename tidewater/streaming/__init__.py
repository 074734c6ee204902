"""Incremental cleaning of raw position files as they land (Structured Streaming)."""
