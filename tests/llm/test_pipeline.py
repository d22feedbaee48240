"""End-to-end tests that the token files reflect every stage of the corpus pipeline."""

from collections import Counter
from itertools import accumulate

import corpus_pipeline
import pyarrow as pa

from starloom.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    count_retained_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_tuples, write_tables

LANGS = list(SYLLABLES)
BENCHMARK_PASSAGE = generate_text(500, 12)
CLEAN_DOCS = [
    (n, generate_text(n, 1500, LANGS[n % 3]), LANGS[n % 3], f"s{n % 2}")
    for n in range(1, 41)
]
DUPLICATE_DOCS = [
    (100, CLEAN_DOCS[0][1], "bb", "s0"),
    (101, CLEAN_DOCS[1][1].replace(" ", "\n") + " ja", "cc", "s0"),
]
CONTAMINATED_DOC = (
    102,
    f"{generate_text(102, 200)} {BENCHMARK_PASSAGE.upper()}.",
    "aa",
    "s0",
)
BENCHMARK = pa.table({"item_id": [1], "text": [BENCHMARK_PASSAGE]})


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    edge_cases = [row for row in make_edge_case_rows() if row[0] != 9005]
    docs_df = documents(
        spark, [*CLEAN_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, *edge_cases]
    )
    data_dir = write_tables(
        tmp_path, {"documents": docs_df.toArrow(), "benchmark": BENCHMARK}
    )
    stage_counts = [count_retained_documents(docs_df)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_counts.append(count_retained_documents(docs_df))
    raw, identified, deduplicated, decontaminated, mixed = stage_counts

    assert raw - identified == Counter(
        row for row in edge_cases if len(row[1] or "") < 100
    )
    assert identified - deduplicated == Counter(
        [*DUPLICATE_DOCS, edge_cases[5], edge_cases[8]]
    )
    assert deduplicated - decontaminated == {CONTAMINATED_DOC: 1}
    # The two small sources can't meet their quota, so all their documents are upsampled 3x.
    assert set(mixed) <= set(decontaminated) and {mixed[row] for row in CLEAN_DOCS} == {
        3
    }

    written = to_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "start", "doc_id", "n_tokens"
    )
    assert Counter(row[1] for row in written) == Counter(
        row[0] for row in mixed.elements()
    )
    assert [row[0] for row in written] == [0, *accumulate(row[2] for row in written)][
        :-1
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    tables = {"documents": documents(spark, []).toArrow(), "benchmark": BENCHMARK}
    assert corpus_pipeline.run(spark, write_tables(tmp_path, tables)).isEmpty()
