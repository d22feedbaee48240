"""Sentiment classification and complaint topic extraction for review comments."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    split,
    zip_with,
)

from starloom.functions.arithmetic import ratio
from starloom.functions.dates import month_start
from starloom.functions.text import UNKNOWN, fold_to_ascii
from starloom.models.regression import PREDICTION_DECIMALS
from starloom.operators.dedup import ROW_NO, keep_first
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import materialize
from starloom.warehouse import facts

OTHER_COMPLAINTS = "(other)"

# Standard stop word lists include these negations, but they are needed to detect complaints.
_NEGATIONS = {"não", "nem", "sem"}

# Punctuation, and the Portuguese for "and" and "but".
_CLAUSE_DELIMITER_PATTERN = r"[.,;:!?\n]+| e | mas "


def _comment_text() -> Column:
    return lower(concat_ws("\n", "review_comment_title", "review_comment_message"))


def _is_negative() -> Column:
    return col("review_score") <= 2


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]++|\p{So}"), 0)


def _bigrams(tokens: Column) -> Column:
    next_tokens = F.slice(tokens, 2, size(tokens))
    return array_compact(
        zip_with(tokens, next_tokens, lambda a, b: concat(a, lit(" "), b))
    )


def predict_negative_reviews(reviews: DataFrame, train_cutoff: date) -> DataFrame:
    """Predict from text the probability of a 1 or 2 score for reviews from ``train_cutoff`` on.

    Naive Bayes trains in a single pass, and hashing unigrams and bigrams keeps the model size
    independent of the vocabulary. Features are L2-normalized so length doesn't inflate confidence.
    """
    creation_date = col("review_creation_date").cast("date")
    is_usable = col("review_score_valid_flag") & (col("review_comment_message") != "")
    tokenized_df = materialize(
        reviews.where(is_usable & creation_date.isNotNull()).select(
            ROW_NO,
            "review_id",
            _is_negative().alias("is_negative"),
            (creation_date < train_cutoff).alias("is_known"),
            _tokenize(fold_to_ascii(_comment_text())).alias("words"),
        )
    )
    terms_df = tokenized_df.withColumn("terms", concat("words", _bigrams(col("words"))))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=2**16, binary=True
    )
    normalizer = Normalizer(inputCol="hashed", outputCol="features")
    features_df = normalizer.transform(hashing_tf.transform(terms_df))
    train_df = features_df.where("is_known")
    test_df = features_df.where(~col("is_known"))
    train_count, negative_count = train_df.agg(
        count("*"), count_if("is_negative")
    ).first()
    probability = lit((negative_count + 1) / (train_count + 2))
    if 0 < negative_count < train_count:
        labelled_df = train_df.withColumn("label", col("is_negative").cast("double"))
        test_df = NaiveBayes(smoothing=0.01).fit(labelled_df).transform(test_df)
        probability = vector_to_array(col("probability"))[1]
    rounded_probability = F.round(probability, PREDICTION_DECIMALS).alias(
        "negative_probability"
    )
    return test_df.select(ROW_NO, "review_id", "is_negative", rounded_probability)


def _extract_phrases(commented_df: DataFrame) -> DataFrame:
    """Return one row per bigram, after stop word removal, with its review and clause number."""
    stop_words = sorted(
        set(StopWordsRemover.loadDefaultStopWords("portuguese")) - _NEGATIONS
    )
    clauses = posexplode(split(_comment_text(), _CLAUSE_DELIMITER_PATTERN)).alias(
        "clause_no", "clause"
    )
    content_tokens = F.filter(
        _tokenize(col("clause")), lambda token: ~token.isin(stop_words)
    )
    return (
        commented_df.select(ROW_NO, _is_negative().alias("is_negative"), clauses)
        .withColumn("words", content_tokens)
        .withColumn("phrase", explode(_bigrams(col("words"))))
        .select(
            ROW_NO,
            "is_negative",
            "clause_no",
            fold_to_ascii(col("phrase")).alias("topic"),
        )
    )


def extract_complaint_topics(
    reviews: DataFrame, min_share: float = 0.005, min_lift: float = 3
) -> DataFrame:
    """Return the commented negative reviews with their frequent complaint phrases as ``topics``.

    A phrase qualifies if it occurs in at least ``min_share`` of negative reviews, and ``min_lift``
    times as often as in other reviews. Each clause is assigned its most frequent qualifying phrase,
    so overlapping phrases yield one topic. A review with no such phrase gets the topic ``(other)``.
    """
    has_text = concat("review_comment_title", "review_comment_message") != ""
    commented_df = materialize(reviews.where(col("review_score_valid_flag") & has_text))
    is_negative = _is_negative()
    negative_count, other_count = commented_df.agg(
        count_if(is_negative), count_if(~is_negative)
    ).first()
    phrases = materialize(_extract_phrases(commented_df))
    negative_freq = col("complaints")
    other_freq = col("praises")
    lift = ratio(
        negative_freq * (other_count + 1.0), (other_freq + 1.0) * negative_count
    )
    topics = (
        phrases.drop("clause_no")
        .distinct()
        .groupBy("topic")
        .agg(
            count_if("is_negative").alias("complaints"),
            count_if(~col("is_negative")).alias("praises"),
        )
        .where(
            (negative_freq >= max(2, min_share * negative_count)) & (lift >= min_lift)
        )
    )
    mentions = lookup_join(phrases.where("is_negative"), topics, ["topic"], "inner")
    clause_topics = keep_first(
        mentions, [ROW_NO, "clause_no"], [negative_freq.desc(), "topic"]
    )
    review_topics = clause_topics.groupBy(ROW_NO).agg(
        collect_set("topic").alias("topics")
    )
    return (
        commented_df.where(is_negative)
        .join(review_topics, ROW_NO, "left")
        .withColumn("topics", coalesce("topics", lit([OTHER_COMPLAINTS])))
    )


def complaints_by_category(
    reviews: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each topic's count and share of negative reviews per product category and month.

    A review counts for every category in its order, or for ``unknown`` if there is none.
    """
    valid_items = facts.filter_valid_order_ids(items).withColumnRenamed(
        "product_id", "product_natural_key"
    )
    order_categories = (
        facts.link(valid_items, products, "product", "category_name_en")
        .select("order_id", "category_name_en")
        .fillna({"category_name_en": UNKNOWN})
        .distinct()
    )
    group_cols = ["category_name_en", "review_month"]
    counts = materialize(
        lookup_join(extract_complaint_topics(reviews), order_categories, ["order_id"])
        .fillna({"category_name_en": UNKNOWN})
        .withColumn(
            "review_month", month_start(col("review_creation_date").cast("date"))
        )
        .select(*group_cols, posexplode("topics").alias("position", "topic"))
        .groupBy(*group_cols, "topic")
        .agg(
            count("*").alias("review_count"),
            count_if(col("position") == 0).alias("firsts"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("firsts").alias("negative_reviews"))
    share = ratio(col("review_count"), col("negative_reviews"))
    return lookup_join(counts.drop("firsts"), totals, group_cols).withColumn(
        "topic_share", share
    )
