"""End-to-end pipelines that chain the staging, reconciliation, loading and scoring phases."""
