"""Load marketplace CSV deliveries into a validated star schema and report on it."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import LoadError, ReconcileError, StarloomError
from starloom.jobs import JOBS, with_date
from starloom.plans.full_run import run_full_load, summarize_quality
from starloom.plans.nightly_run import merge_staged
from starloom.reconcile.phase import build_outcome_report, run_reconcile
from starloom.reconcile.tables import CleanTables
from starloom.session import build_session
from starloom.sources.deliveries import DeliveryFolder
from starloom.sources.registry import SOURCES
from starloom.sources.store import FORMAT_OPTIONS, STORE_SETTING, TableStore
from starloom.staging.phase import run_staging, stage_in_batches
from starloom.warehouse.exports import describe_exports, export_dimensions
from starloom.warehouse.phase import (
    PUBLISHED,
    load_warehouse,
    reload_table,
    count_table_rows,
)
from starloom.warehouse.star import STAR_TABLES, PublishedStar

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 60


def _parse_source_pattern(argument: str) -> tuple[str, str]:
    source_name, _, pattern = argument.partition("=")
    if source_name not in SOURCES or not pattern:
        raise ArgumentTypeError(
            f"expected SOURCE=PATTERN with one of {', '.join(SOURCES)}"
        )
    return source_name, pattern


def _read_delivery_folder(spark: SparkSession, args: Namespace) -> DeliveryFolder:
    patterns = defaultdict(list)
    for source_name, pattern in args.files or []:
        patterns[source_name].append(pattern)
    return DeliveryFolder.read(spark, args.deliveries, patterns)


def _run_full_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage and clean a folder of CSV files, publish the star schema and score its data quality."""
    store = TableStore(spark, args.store)
    deliveries = _read_delivery_folder(spark, args)
    return run_full_load(
        store, deliveries, args.load_date, not args.resume, args.strict
    )


def _run_nightly_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage only the new files in a folder and merge them into every layer."""
    store = TableStore(spark, args.store)
    stage_in_batches(
        store, _read_delivery_folder(spark, args), args.files_per_batch, args.reload
    )
    return merge_staged(store, args.load_date)


def _run_stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of CSV files into the staging tables."""
    store = TableStore(spark, args.store)
    deliveries = _read_delivery_folder(spark, args)
    return run_staging(
        store, deliveries, args.sources, not args.keep_going, args.reload
    )


def _run_reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the staging tables and write the reconciled tables."""
    store = TableStore(spark, args.store)
    staged = CleanTables.from_staging(spark, store.snapshot().read)
    outcomes = run_reconcile(store, staged, args.sources, not args.keep_going)
    failed_jobs = [
        outcome.job_name for outcome in outcomes if outcome.error is not None
    ]
    if failed_jobs:
        raise ReconcileError(f"cleaning failed for {', '.join(failed_jobs)}")
    return build_outcome_report(outcomes, staged, store.snapshot())


def _run_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the star schema from the reconciled tables and score its data quality."""
    store = TableStore(spark, args.store)
    reconciled = CleanTables.from_reconciled(store.snapshot())
    load_warehouse(store, reconciled, args.load_date, args.strict)
    return summarize_quality(store)


def _run_reload_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload one star schema table, unless that would leave it empty or orphan sales rows."""
    store = TableStore(spark, args.store)
    reconciled = CleanTables.from_reconciled(store.snapshot())
    result = reload_table(store, reconciled, args.table, args.load_date, args.strict)
    if result.outcome != PUBLISHED:
        counts = (
            f"{result.offered_rows} rows offered, {result.orphan_rows} sales orphaned"
        )
        raise LoadError(f"{args.table}: {result.outcome}, {counts}")
    return count_table_rows(store.snapshot())


def _run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the published dimensions as CSV files."""
    store = TableStore(spark, args.store)
    return describe_exports(export_dimensions(store, PublishedStar(store.snapshot())))


def _list_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the published tables and their data directories."""
    return TableStore(spark, args.store).snapshot().contents()


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement on the published tables."""
    TableStore(spark, args.store).snapshot().create_views()
    return spark.sql(args.statement)


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a table store or a folder of Parquet tables."""
    if args.publish_to:
        spark.conf.set(STORE_SETTING, args.publish_to)
    job = with_date(JOBS[args.name], args.date) if args.date else JOBS[args.name]
    return job(spark, args.data)


_ARGUMENTS = {
    "deliveries": {"help": "folder with the delivered CSV files, plain or compressed"},
    "store": {"help": "root folder of the published tables"},
    "table": {
        "choices": STAR_TABLES,
        "metavar": "table",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "tables go by their names, such as fact_sale_item"},
    "name": {"choices": JOBS, "metavar": "name", "help": "one of: %(choices)s"},
    "data": {"help": "a store, or a folder with <table>.parquet inputs"},
    "--load-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "day from which new dimension rows are valid (default: today)",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the job's load date, or the day up to which a model learns",
    },
    "--sources": {
        "nargs": "+",
        "choices": SOURCES,
        "metavar": "SOURCE",
        "help": "%(choices)s",
    },
    "--files-per-batch": {
        "type": int,
        "default": 10_000,
        "help": "files that are staged and committed together (default: %(default)s)",
    },
    "--files": {
        "type": _parse_source_pattern,
        "nargs": "+",
        "metavar": "SOURCE=PATTERN",
        "help": "each source's files, such as orders='shop/o_*' (default: by the source's name)",
    },
    "--publish-to": {
        "help": "store that keeps the job's tables and progress (default: none)"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail instead of setting files or sales aside",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the files that are already staged",
    },
    "--reload": {
        "action": "store_true",
        "help": "let changed files replace their staged rows",
    },
    "--keep-going": {
        "action": "store_true",
        "help": "go on after a failed file or job",
    },
    "--output": {
        "help": f"new folder for the whole result (default: show {MAX_DISPLAY_ROWS} rows)"
    },
    "--format": {
        "choices": FORMAT_OPTIONS,
        "default": "parquet",
        "help": "format of the output",
    },
}

_INGEST_ARGUMENTS = ("deliveries", "store", "--files")
_COMMANDS = {
    "full-load": (
        _run_full_load,
        *_INGEST_ARGUMENTS,
        "--load-date",
        "--strict",
        "--resume",
    ),
    "nightly-load": (
        _run_nightly_load,
        *_INGEST_ARGUMENTS,
        "--load-date",
        "--files-per-batch",
        "--reload",
    ),
    "stage": (_run_stage, *_INGEST_ARGUMENTS, "--sources", "--keep-going", "--reload"),
    "reconcile": (_run_reconcile, "store", "--sources", "--keep-going"),
    "warehouse": (_run_warehouse, "store", "--load-date", "--strict"),
    "reload-table": (_run_reload_table, "table", "store", "--load-date", "--strict"),
    "export": (_run_export, "store"),
    "tables": (_list_tables, "store"),
    "sql": (_run_sql, "store", "statement"),
    "job": (_run_job, "name", "data", "--date", "--publish-to"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--output", "--format"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except StarloomError as error:
        log.error("%s", error)
        return 1
    if args.output:
        result.write.save(args.output, args.format, **FORMAT_OPTIONS[args.format])
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
