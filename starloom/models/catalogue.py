"""Product category imputation from numeric product attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    right,
    when,
)

from starloom.functions.text import UNKNOWN
from starloom.operators.dedup import keep_first
from starloom.sources.scratch import materialize
from starloom.warehouse.dimensions import PRODUCT_MEASURES

FEATURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    *PRODUCT_MEASURES,
)


def impute_categories(
    products: DataFrame, holdout_suffixes: Sequence[str] = "012"
) -> DataFrame:
    """Predict every product's category using Gaussian naive Bayes on log-transformed features.

    Categorised products whose id ends in one of ``holdout_suffixes`` are excluded from training,
    so their predictions can be used to estimate the accuracy on uncategorised products.
    """
    category = col("product_category_name")
    known_category = when(~category.isin("", UNKNOWN), category)
    split_name = (
        when(known_category.isNull(), "missing")
        .when(right("product_id", lit(1)).isin(*holdout_suffixes), "test")
        .otherwise("train")
    )
    catalogue = materialize(
        keep_first(products.where(col("product_id") != ""), ["product_id"]).select(
            "product_id",
            split_name.alias("split_name"),
            known_category.alias("known_category"),
            *[log(when(col(name) > 0, col(name))).alias(name) for name in FEATURES],
        )
    )
    output_cols = ("product_id", "split_name", "known_category")
    is_train = col("split_name") == "train"
    train_count, *means = (
        catalogue.where(is_train).agg(count("*"), *map(avg, FEATURES)).first()
    )
    if not train_count:
        return catalogue.select(
            *output_cols, lit(None).cast("string").alias("predicted_category")
        )

    imputed_features = [
        coalesce(name, lit(mean or 0.0)) for name, mean in zip(FEATURES, means)
    ]
    features_df = catalogue.withColumn(
        "features", array_to_vector(array(*imputed_features))
    )
    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        NaiveBayes(modelType="gaussian"),
    ]
    indexer, classifier = (
        Pipeline(stages=stages).fit(features_df.where(is_train)).stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_decoder.transform(classifier.transform(features_df)).select(
        *output_cols, "predicted_category"
    )
