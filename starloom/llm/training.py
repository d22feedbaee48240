"""Holdout splitting and label preparation for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, isnotnull


@dataclass(frozen=True)
class HoldOut:
    """A split that holds out rows where crc32(doc_id as string) mod ``folds`` equals ``fold``.

    Rows with a null doc_id are excluded from both the holdout and training sets.
    """

    folds: int
    fold: int

    def _remainder(self) -> Column:
        return crc32(col("doc_id").cast("string").cast("binary")) % self.folds

    def flag(self) -> Column:
        """Return the boolean ``held_out`` column."""
        return self._remainder().eqNullSafe(self.fold).alias("held_out")

    def training_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows in all folds except the holdout fold."""
        return df.where(self._remainder() != self.fold)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring non-binary values. Conflicts resolve to 1."""
    valid_labels = labels.where(isnotnull("doc_id") & col(label_col).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
