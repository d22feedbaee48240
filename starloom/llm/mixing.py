"""Resample sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate r, its expected number of copies. Rates are kept close to 1 by
minimising sum(r log r - r), subject to every source meeting its token target and no rate
exceeding ``max_copies``. The solution is r = min(max_copies, exp(tilt * size)), with one tilt per
source, where the tilts minimise a convex dual. Long documents are therefore upsampled or
downsampled more strongly than short ones.

No per-source data is collected to the driver, so this scales to millions of sources.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from starloom.llm.rows import (
    document_key,
    join_skewed_documents,
    row_key,
    unpack_rows,
    with_position,
)
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize

MAX_COPIES = 3
# Relative convergence tolerance for Newton's method. The rounding step corrects the residual.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 60

_STRATUM_COLUMNS = ["source", "size"]


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_position(sources, [], [asc_nulls_last("source")], "rank")
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_budget(
    cells: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess over a source's capacity."""
    source_sizes = cells.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(lookup_join(source_sizes, source_weights, ["source"]))
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = scale * weight >= capacity
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            target = least(scale * weight, capacity).alias("target")
            return sources.select("source", "source_size", target)
        scale = next_scale


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") == 0, 1.0).otherwise(capped_rate)


def _newton_step(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Update each source's tilt with one safeguarded Newton step.

    The Hessian is diagonal, so one aggregation computes every source's gradient and curvature.
    The step solves log(tokens) = log(target), which is nearly linear in the tilt, and falls back
    to bisection if it would leave the interval that brackets the solution.
    """
    rate = _sampling_rate(max_copies)
    size = col("size")
    tilt = col("tilt")
    target = col("target")
    cell_tokens = rate * size * col("count")
    source_totals = (
        lookup_join(cells, sources, ["source"])
        .groupBy("source", "source_size", "target", "tilt", "low", "high")
        .agg(
            F.sum(cell_tokens).alias("tokens"),
            F.sum(when(rate < max_copies, cell_tokens * size)).alias("curvature"),
        )
    )
    tokens = col("tokens")
    low = when(tokens < target, tilt).otherwise(col("low"))
    high = when(tokens > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + try_divide(tokens * (log(target) - log(tokens)), "curvature")
    converged = F.abs(tokens - target) <= TOLERANCE * target
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    return source_totals.withColumns({**updates, "settled": converged})


def _solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    ratio = coalesce(try_divide("target", "source_size"), lit(0.0))
    sources = targets.withColumns(
        {
            "tilt": when(ratio >= max_copies, math.inf)
            .when(ratio == 0, -math.inf)
            .otherwise(0),
            # Every non-zero size is at least 1, which bounds the tilt.
            "low": least(log(ratio), lit(0.0)) - 1,
            "high": lit(math.log(max_copies) + 1),
        }
    )
    for _ in range(MAX_NEWTON_STEPS):
        sources = materialize(_newton_step(cells, sources, max_copies))
        if sources.where(~col("settled")).isEmpty():
            break
    return sources.select("source", "source_size", "target", "tilt")


def _round_source_copies(cells: pa.Table) -> pa.Table:
    """Add ``rounded_up``: the number of documents of each size that get floor(rate) + 1 copies.

    Sizes are processed in descending order, carrying the rounding error forward. A source with
    T tokens has fewer than sqrt(2T) + 1 distinct sizes, regardless of its document count.
    """
    cells = cells.sort_by([("size", "descending")])
    size, count, rate = (cells[name].to_numpy() for name in ("size", "count", "rate"))
    eligible_counts = np.where(rate % 1 > 0, count, 0)
    deficit = cells["target"][0].as_py() - (size * count * np.floor(rate)).sum()
    expected_remaining = (size * count * (rate % 1)).sum()
    max_remaining = (size * eligible_counts).sum()
    rounded_up = np.zeros(len(cells), np.int64)
    for i in np.flatnonzero(eligible_counts):
        expected_remaining -= size[i] * count[i] * (rate[i] % 1)
        max_remaining -= size[i] * eligible_counts[i]
        # Within these bounds, the remaining smaller documents can still meet the target.
        lower = math.ceil((deficit - max_remaining) / size[i])
        upper = deficit // size[i]
        if lower <= upper:
            desired_count = min(
                max(round((deficit - expected_remaining) / size[i]), lower), upper
            )
        else:
            desired_count = round((deficit - max_remaining / 2) / size[i])
        rounded_up[i] = min(max(desired_count, 0), eligible_counts[i])
        deficit -= size[i] * rounded_up[i]
    return cells.append_column("rounded_up", pa.array(rounded_up))


def _build_sampling_plan(
    docs: DataFrame,
    key: Column,
    weights: DataFrame,
    size: Column | None,
    share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError("share can't be negative, and max_copies must be at least 1")
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = materialize(docs.select(key, "source", size.alias("size")))
    cells = materialize(doc_sizes.groupBy(*_STRATUM_COLUMNS).count())
    tilts = _solve_tilts(
        cells, _allocate_budget(cells, weights, share, max_copies), max_copies
    )
    cell_rates = lookup_join(cells, tilts, ["source"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    schema = cell_rates.withColumn("rounded_up", lit(None).cast("long")).schema
    rounded_cells = materialize(
        cell_rates.groupBy("source").applyInArrow(_round_source_copies, schema)
    )
    sampling_hash = xxhash64("key.doc_id", "key.digest", "source", lit(seed))
    ranked_docs = with_position(
        doc_sizes, _STRATUM_COLUMNS, [sampling_hash, "key"], "draw"
    )
    copies = floor("rate") + (col("draw") < col("rounded_up")).cast("int")
    return lookup_join(ranked_docs, rounded_cells, _STRATUM_COLUMNS).withColumn(
        "copies", copies.cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return each row's sampling plan: doc_id, source, size, source_size, target, rate, copies.

    ``weights`` has ``source`` and ``weight`` columns; missing sources get weight 0. The budget is
    ``share`` times the total size, measured in words unless ``size`` is provided. Each target is
    capped at ``max_copies`` times the source's size.

    Null is treated as a regular source. Rows of size 0, such as null texts, get exactly one copy.
    Duplicate rows are planned individually. Within each (source, size) stratum, a hash seeded with
    ``seed`` selects the documents to round up, so results are deterministic. Documents are never
    truncated, so a very long one can make its source miss the target. Other columns are ignored.
    Empty input gives empty output.
    """
    plan = _build_sampling_plan(
        docs, document_key(), weights, size, share, max_copies, seed
    )
    return plan.select(
        "key.doc_id", *_STRATUM_COLUMNS, "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    plan = _build_sampling_plan(docs, row_key(), weights, size, share, max_copies, seed)
    copy_counts = plan.where("copies > 0").select("key", "copies")
    joined = join_skewed_documents(copy_counts, docs, row_key())
    return unpack_rows(joined.select("row", explode(array_repeat(lit(0), "copies"))))
