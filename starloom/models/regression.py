"""Single-pass least squares regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from starloom.functions.arithmetic import zero_if_null

# A small ridge penalty keeps the fit solvable with constant or collinear features.
_RIDGE = 1e-4

# Floating-point sums vary slightly with task order, so round predictions for reproducibility.
PREDICTION_DECIMALS = 6


@dataclass(frozen=True)
class LinearFit:
    """A fitted model's ``prediction`` expression over the feature columns and its training RMSE."""

    prediction: Column
    root_mean_squared_error: float


def with_missing_indicator(feature: Column) -> list[Column]:
    """Return the feature and a null indicator, so the model learns the effect of missing values."""
    return [feature, feature.isNull()]


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> LinearFit:
    """Regress ``label`` on numeric or boolean features, treating null features as 0.

    If ``df`` is empty, the model predicts 0. It is scanned several times, so materialize it first.
    """
    numeric_features = [zero_if_null(feature.cast("double")) for feature in features]
    train_df = df.select(
        array_to_vector(array(*numeric_features)).alias("features"),
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    )
    if train_df.isEmpty():
        return LinearFit(lit(0.0), 0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE, weightCol="weight").fit(
        train_df
    )
    terms = (
        float(coef) * feature
        for coef, feature in zip(model.coefficients, numeric_features)
    )
    return LinearFit(
        sum(terms, lit(model.intercept)), model.summary.rootMeanSquaredError
    )
