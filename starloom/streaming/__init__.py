"""Structured Streaming jobs that update published tables with exactly-once semantics."""
