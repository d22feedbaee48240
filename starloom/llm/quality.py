"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a multivariate Gaussian over text statistics. The
score is the posterior probability of the good class.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starloom.llm.texts import map_texts
from starloom.llm.training import binary_labels

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_line_share",
    "compressed_share",
)
_NUM_SIZE_STATISTICS = 3
_SHORT_WORD_BYTES = 3
# Smoothing term added to each proportion's denominator to avoid extreme values on short texts.
_PSEUDO_COUNT = 8

_STOP_PUNCTUATION = ".,"
_BYTE_CLASSES = np.array(
    [
        [chr(code) in members for code in range(256)]
        for members in (
            string.ascii_uppercase,
            string.digits,
            _STOP_PUNCTUATION,
            set(string.punctuation) - set(_STOP_PUNCTUATION),
        )
    ],
    np.int64,
)


def _compute_ratio_terms(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[tuple[int, int]]:
    """Return the numerator and denominator of each statistic."""
    words = text.lower().split()
    lines = list(filter(bytes.strip, text.splitlines()))
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_class_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        (len(words), 1),
        (word_lengths.sum(), len(words)),
        (len(words), len(lines)),
        *[(count, len(text)) for count in byte_class_counts],
        (np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES), len(words)),
        (len(word_counts), len(words)),
        (max(word_counts.values(), default=0), len(words)),
        (sum(map(bytes.__eq__, words, words[1:])), len(words)),
        (len(lines) - len(set(lines)), len(lines)),
        (min(len(compressor.compress(text)), len(text)), len(text)),
    ]


def _compute_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute approximately normal features: log sizes and arcsine-square-root proportions."""
    compressor = zstandard.ZstdCompressor(level=1)
    ratio_terms = np.array(
        [_compute_ratio_terms(text, compressor) for text in texts], float
    )
    counts = ratio_terms[..., 0]
    totals = ratio_terms[..., 1]
    sizes = counts[:, :_NUM_SIZE_STATISTICS] / np.maximum(
        totals[:, :_NUM_SIZE_STATISTICS], 1
    )
    proportions = counts[:, _NUM_SIZE_STATISTICS:] / (
        totals[:, _NUM_SIZE_STATISTICS:] + _PSEUDO_COUNT
    )
    return np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(proportions))])


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, len(STATISTICS))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``: the full text's transformed ``STATISTICS``, treating null as empty."""
    statistics = map_texts(
        lambda texts: _to_list_array(_compute_statistics(texts)), "array<double>"
    )
    return docs.withColumn("statistics", statistics)


@dataclass(frozen=True)
class Gaussian:
    """Gaussian model of one class, with the covariance's Cholesky factor computed at fit time."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus log density, up to a constant shared by all classes."""
        mahalanobis = (
            np.linalg.solve(self.cholesky, (features - self.mean).T) ** 2
        ).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one Gaussian each for bad (label 0) and good (label 1) documents."""

    bad: Gaussian
    good: Gaussian

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of features."""
        log_odds = self.good.log_joint(features) - self.bad.log_joint(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, statistics) per label to get count, sums and cross-products."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _collect_moments(labelled: DataFrame) -> np.ndarray:
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    partial_sums = labelled.mapInArrow(_partial_moments, "cell long, value double")
    for flat_idx, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_idx] = value
    return moments


def _fit_discriminant(
    moments: np.ndarray, pooling: float, ridge: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian(log_prior, *standard_normal) for log_prior in log_priors)
        )
    means = moments[:, 0, 1:] / counts[:, None]
    scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
    pooled_covariance = scatters.sum(axis=0) / counts.sum()
    diagonal = np.diag(np.maximum(np.diag(pooled_covariance), 1e-6))
    gaussians = []
    for log_prior, count, mean, scatter in zip(
        log_priors, counts, means, scatters, strict=True
    ):
        covariance = (scatter + pooling * pooled_covariance) / (count + pooling)
        covariance = (1 - ridge) * covariance + ridge * diagonal
        gaussians.append(Gaussian(log_prior, mean, np.linalg.cholesky(covariance)))
    return QualityModel(*gaussians)


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    pooling: float = 10.0,
    ridge: float = 0.2,
) -> QualityModel:
    """Fit a quality model on the ``with_statistics`` rows labelled 0 or 1 in ``labels``.

    Only per-class moments are collected to the driver. Each covariance is shrunk towards the
    pooled covariance, weighted as ``pooling`` rows, and then towards the pooled diagonal by the
    fraction ``ridge``. This keeps the fit stable for small classes and constant features.
    Duplicate rows are counted each time. If either class is missing, the model scores every text
    with the smoothed prior of label 1.
    """
    if pooling < 0 or not 0 < ridge <= 1:
        raise ValueError(
            "pooling can't be negative, and ridge must be above 0 and at most 1"
        )
    labelled = doc_stats.select("doc_id", "statistics").join(
        binary_labels(labels, label_column), "doc_id"
    )
    return _fit_discriminant(
        _collect_moments(labelled.select("label", "statistics")), pooling, ridge
    )


def score_quality(
    doc_stats: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` columns to the output of ``with_statistics``.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. All rows are scored
    without a shuffle, including duplicates and rows with no doc_id. Null and empty texts are scored
    on all-zero statistics. Existing columns are preserved unless they share an output name. Empty
    input gives empty output.
    """

    def predict_proba(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_matrix(statistics)))

    score = arrow_udf(predict_proba, "double")("statistics")
    return doc_stats.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
