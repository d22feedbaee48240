"""Ingestion of CSV deliveries into string-typed staging tables, with a checkpoint per file."""
