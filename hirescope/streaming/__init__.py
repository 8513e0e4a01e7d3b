"""Incremental refresh of the history and its aggregates with Structured Streaming."""
