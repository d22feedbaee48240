"""Predefined corpus processing jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from starloom.llm.decontamination import find_contamination
from starloom.llm.language import fit_dictionaries, identify_language
from starloom.llm.mixing import assign_cyclic_weights, plan_mix
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.quality import fit_quality, score_quality, with_statistics
from starloom.llm.sharding import (
    assign_shards,
    build_group_edges,
    text_digest,
    text_size,
)
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.texts import utf8
from starloom.llm.token_files import read_checksums, write_token_files
from starloom.llm.toxicity import fit_toxicity, score_toxicity
from starloom.llm.training import HoldOut
from starloom.sources.scratch import materialize, new_scratch_path
from starloom.sources.tables import read_table

TOXICITY_HOLD_OUT = HoldOut(folds=5, fold=0)
LANGUAGE_HOLD_OUT = HoldOut(folds=4, fold=2)
QUALITY_HOLD_OUT = HoldOut(folds=4, fold=2)

SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
NEIGHBOURS = 20
QUERY_ID_DIVISOR = 20


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = TOXICITY_HOLD_OUT.training_rows(
        read_table(spark, data_dir, "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, train_labels))
    return scored.select("doc_id", TOXICITY_HOLD_OUT.flag(), "score", "predicted")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    doc_metadata = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            text_size().alias("size"),
            crc32(utf8("text")).alias("text_crc32"),
            text_digest().alias("digest"),
        )
    )
    return assign_shards(
        doc_metadata.drop("digest"), build_group_edges(doc_metadata, "digest"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and the items matched."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def encode_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back to return each document's location and checksum.

    If ``output_dir`` is omitted, the files go to a scratch path that lasts until the application
    exits. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, output_dir, tokenizer_path, END_ID)
    return read_checksums(docs.sparkSession, output_dir)


def token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token files and return the checksums read back."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(LANGUAGE_HOLD_OUT.training_rows(docs))
    predictions = identify_language(docs.select("doc_id", "text"), dictionaries)
    return predictions.select(
        "doc_id", LANGUAGE_HOLD_OUT.flag(), "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    doc_stats = materialize(with_statistics(docs).drop("text"))
    train_labels = QUALITY_HOLD_OUT.training_rows(read_table(spark, data_dir, "labels"))
    scored = score_quality(doc_stats, fit_quality(doc_stats, train_labels))
    return scored.select("doc_id", QUALITY_HOLD_OUT.flag(), "score", "predicted")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_ID_DIVISOR == 0)
    return nearest_neighbours(embeddings, queries, NEIGHBOURS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")
