"""Declarative data quality rules, reports, scores and per-phase data loss audits."""
