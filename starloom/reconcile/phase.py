"""The reconcile phase, which overwrites the reconciled tables with cleaned staging rows."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.errors import SPARK_ERRORS, ReconcileError, StarloomError
from starloom.operators.frames import (
    create_literal_df,
    create_empty_df,
    named_struct,
    union_all,
)
from starloom.operators.validation import require_non_empty, select_names
from starloom.reconcile.tables import CleanTables
from starloom.session import cancel_job_group, run_concurrently
from starloom.sources.registry import SOURCES
from starloom.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutcome:
    """The outcome of the cleaning job for one source."""

    job_name: str
    error: Exception | None = None

    @property
    def status(self) -> str:
        """SUCCESS or FAILED."""
        return "SUCCESS" if self.error is None else "FAILED"


def _validate(staged: CleanTables, source_name: str) -> None:
    require_non_empty(staged.rows(source_name), SOURCES[source_name].staging_table)


def _overwrite_reconciled_table(
    draft: Transaction, staged: CleanTables, source_name: str
) -> DataFrame:
    return draft.replace(
        SOURCES[source_name].reconciled_table, staged.reconciled(source_name)
    )


def reconcile_source(
    draft: Transaction, staged: CleanTables, source_name: str
) -> DataFrame:
    """Overwrite one reconciled table and return it as written. Raise if the input is invalid."""
    _validate(staged, source_name)
    return _overwrite_reconciled_table(draft, staged, source_name)


def _try_step(step: Callable[[str], object], name: str) -> JobOutcome:
    try:
        step(name)
    except (StarloomError, *SPARK_ERRORS) as error:
        return JobOutcome(name, error)
    return JobOutcome(name)


def _run_reconcile_jobs(
    draft: Transaction, staged: CleanTables, job_names: Sequence[str], fail_fast: bool
) -> list[JobOutcome]:
    """Run the jobs concurrently. With ``fail_fast``, a failed job cancels those listed after it."""
    job_group_ids = {name: f"reconcile-{name}-{uuid.uuid4().hex}" for name in job_names}

    def run_job(name: str) -> JobOutcome:
        draft.spark.sparkContext.setJobGroup(job_group_ids[name], f"cleaning {name}")
        outcome = _try_step(partial(_overwrite_reconciled_table, draft, staged), name)
        if fail_fast and outcome.error:
            for later_job in job_names[job_names.index(name) + 1 :]:
                cancel_job_group(draft.spark, job_group_ids[later_job])
        return outcome

    return run_concurrently(draft.spark, run_job, job_names)


def run_reconcile(
    store: TableStore,
    staged: CleanTables,
    jobs: Collection[str] | None = None,
    fail_fast: bool = True,
) -> list[JobOutcome]:
    """Run the given cleaning ``jobs``, or all nine. A failed job leaves its table unchanged.

    All inputs are validated first. The jobs then run concurrently but take effect in their standard
    order. With ``fail_fast``, jobs after the first failure are skipped or cancelled,
    those before it are published, and ``ReconcileError`` is raised.
    """
    job_names = select_names(jobs, SOURCES)
    validation_outcomes = run_concurrently(
        store.spark, partial(_try_step, partial(_validate, staged)), job_names
    )
    outcomes = dict(zip(job_names, validation_outcomes, strict=True))

    def is_successful(name: str) -> bool:
        return outcomes[name].error is None

    with store.publish() as draft:
        runnable_jobs = list(
            (takewhile if fail_fast else filter)(is_successful, job_names)
        )
        outcomes.update(
            zip(
                runnable_jobs,
                _run_reconcile_jobs(draft, staged, runnable_jobs, fail_fast),
            )
        )
        failed_jobs = [name for name in job_names if not is_successful(name)]
        if fail_fast and failed_jobs:
            aborted_jobs = job_names[job_names.index(failed_jobs[0]) :]
            draft.restore(SOURCES[name].reconciled_table for name in aborted_jobs)
    for name in failed_jobs:
        error = outcomes[name].error
        if fail_fast:
            raise ReconcileError(f"cleaning {name} failed: {error}") from error
        log.error("cleaning %s failed: %s", name, error)
    return list(outcomes.values())


def build_outcome_report(
    outcomes: Collection[JobOutcome], staged: CleanTables, snapshot: Snapshot
) -> DataFrame:
    """Report each job's status and source, loaded and removed row counts (null for failed jobs)."""
    count_cols = ("source_rows", "loaded_rows")
    schema = "job_name string, status string, source_rows bigint, loaded_rows bigint"
    report_dfs = [create_empty_df(staged.spark, schema)]
    for outcome in outcomes:
        name = outcome.job_name
        report_dfs.append(
            create_literal_df(
                staged.spark, [named_struct(job_name=name, status=outcome.status)]
            )
        )
        if outcome.error is None:
            table_dfs = staged.rows(name), snapshot.read(SOURCES[name].reconciled_table)
            for count_col, df in zip(count_cols, table_dfs, strict=True):
                report_dfs.append(
                    df.agg(lit(name).alias("job_name"), count("*").alias(count_col))
                )
    return (
        union_all(report_dfs)
        .groupBy("job_name")
        .agg(*[F.max(name).alias(name) for name in ("status", *count_cols)])
        .withColumn("removed_rows", col("source_rows") - col("loaded_rows"))
    )
