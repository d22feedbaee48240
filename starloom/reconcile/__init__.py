"""Convert staged text data into typed, normalised, deduplicated tables."""
