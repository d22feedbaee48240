"""Staging and checkpoint jobs that run on a data directory's deliveries and checkpoint log."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
