"""Incremental loads that update existing dimension and fact tables instead of rebuilding them."""
