"""Pipeline stages that turn raw documents into token files for a training corpus.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every
stage except the last preserves the input columns, including any extra ones. Texts are never
truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.language import drop_unidentified, fit_dictionaries
from starloom.llm.mixing import assign_cyclic_weights, mix_sources
from starloom.llm.queries import LANGUAGE_HOLD_OUT, SOURCE_WEIGHTS, encode_and_verify
from starloom.llm.simhash import drop_near_duplicates
from starloom.session import build_session
from starloom.sources.scratch import release_materialized, materialize
from starloom.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or nearly tied top language scores.

    The language dictionaries are fitted on the input's ``lang`` labels. Rows with a null ``lang``
    are classified like any other, and duplicate rows are either all kept or all dropped.
    """
    return drop_unidentified(
        docs, fit_dictionaries(LANGUAGE_HOLD_OUT.training_rows(docs))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id (nulls last) in each near-duplicate group.

    Exact duplicate rows are reduced to one. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count.

    Null is treated as a separate source, rows with no words are kept once, and duplicate rows are
    counted individually.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back to return each row's position and checksum.

    Duplicates are all written. Null text is treated as empty, and rows with a null doc_id go last.
    """
    return encode_and_verify(docs, output)


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token files to ``output``.

    Intermediate results are materialized as Parquet.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    for _, stage in preprocessing_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return final_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    written_docs = run(build_session(), args.data, args.output)
    written_docs.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
