"""Data sources and sinks: inputs, CSV, scratch storage and published tables."""
