"""End-to-end pipeline runs over the deliveries in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental.sales import classify_sale_changes
from starloom.incremental.schedule import scheduled_loads
from starloom.plans.full_run import run_full_load
from starloom.plans.nightly_run import RUN_LOG, run_nightly_load
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from starloom.warehouse.star import DEFAULT_LOAD_DATE

NIGHTS = (date(2024, 7, 1), DEFAULT_LOAD_DATE)
