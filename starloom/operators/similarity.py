"""Exact string similarity join on edit distance.

If a string is split into k + 1 segments, k edits leave at least one unchanged and near its original
position (Li et al., "Pass-Join", 2011). Strings are therefore compared only if they share such a
segment, using a fixed number of join keys per string regardless of its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from starloom.operators.frames import explode_structs, named_struct

# Salting spreads a common segment, such as "santa ", over this many tasks.
NUM_SALTS = 8


def _generate_segment_probes(max_edits: int) -> Iterator[Column]:
    """Yield each length difference, segment index and shift at which a segment could match."""
    for length_diff in range(-max_edits, max_edits + 1):
        for segment in range(max_edits + 1):
            for shift in range(-segment, segment + 1):
                if abs(length_diff + shift) <= max_edits - segment:
                    yield named_struct(
                        _longer=length_diff, _segment=segment, _shift=shift
                    )


def _segment_key(text_col: str, num_segments: int) -> Column:
    length = F.length(text_col) + col("_longer")
    segment = col("_segment")
    start, end = (
        floor(length * boundary / num_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    substring = substr(text_col, start + col("_shift") + 1, end - start)
    return xxhash64(length, segment, substring).alias("_key")


def edit_distance_join(
    left_df: DataFrame,
    left_col: str,
    right_df: DataFrame,
    right_col: str,
    group_cols: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join on ``group_cols`` and a Levenshtein distance of up to ``max_edits``, added as ``edits``.

    A pair that shares several segments appears several times. Both inputs should be deduplicated.
    """
    num_segments = max_edits + 1
    index_segments = [
        named_struct(_longer=0, _segment=segment, _shift=0)
        for segment in range(num_segments)
    ]
    probe_df = left_df.select(
        "*", explode_structs(_generate_segment_probes(max_edits))
    ).select(
        *left_df.columns,
        _segment_key(left_col, num_segments),
        pmod(F.hash(left_col), NUM_SALTS).alias("_salt"),
    )
    index_df = right_df.select("*", explode_structs(index_segments)).select(
        *right_df.columns,
        _segment_key(right_col, num_segments),
        explode(sequence(lit(0), lit(NUM_SALTS - 1))).alias("_salt"),
    )
    return (
        probe_df.join(index_df, [*group_cols, "_key", "_salt"])
        .withColumn("edits", levenshtein(left_col, right_col, max_edits))
        .where(col("edits") >= 0)
        .drop("_key", "_salt")
    )
