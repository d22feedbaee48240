"""Tests for benchmark decontamination against reference SQL and hand-computed cases."""

from collections import Counter

import pyarrow as pa
import pytest

from starloom.llm import decontamination, queries
from starloom.llm.arrays import HashSet
from starloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import documents, count_retained_documents, make_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_df,
    plain_result,
    read_tables,
    to_sorted_tuples,
    write_tables,
)

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (2, NUMBER_WORDS),
    (10, "Three four five six seven eight nine ten eleven twelve"),
    (3, "Süße Äpfel"),
    (3, "Süße Äpfel"),
    (4, "?!"),
    (5, None),
    (None, "nameless"),
]
TEXTS = [
    f"Zero: {NUMBER_WORDS.upper().replace(' ', ', ')}. End",
    "one two three four five six seven eight nine",
    "ten eleven twelve",
    "a süße_Äpfel b süße äpfel c SüßE\nÄPFEL",
    "süße",
    "Äpfel nameless",
]


@pytest.fixture
def benchmark(spark):
    return make_df(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.fixture
def docs(spark):
    return documents(spark, [*enumerate(TEXTS), *make_edge_case_rows()])


@pytest.mark.parametrize("index_bytes", [10_000, 50])
def test_single_and_multi_pass_scans_find_same_matches(docs, benchmark, index_bytes):
    matches = find_contamination(
        docs.where("doc_id < 9002"), benchmark, index_bytes=index_bytes
    )
    assert to_sorted_tuples(matches, "doc_id", "n_words", "hit_words", "item_ids") == [
        (0, 14, list(range(1, 13)), ["10", "2"]),
        (1, 9, [], []),
        (2, 3, [], []),
        (3, 9, [1, 2, 7, 8], ["3"]),
        (4, 1, [], []),
        (5, 2, [1], []),
        (9000, 0, [], []),
        (9001, 0, [], []),
    ]


def test_removes_contaminated_documents_or_spans_and_preserves_clean_rows(
    docs, benchmark
):
    clean_counts = Counter(
        [*[(n, TEXTS[n], None, None) for n in (1, 2, 4)], *make_edge_case_rows()]
    )
    assert count_retained_documents(drop_contaminated(docs, benchmark)) == clean_counts
    decontaminated_texts = {0: "Zero: . End", 3: "a  b süße äpfel c ", 5: "Äpfel "}
    decontaminated_counts = Counter(
        (doc_id, text, None, None) for doc_id, text in decontaminated_texts.items()
    )
    assert (
        count_retained_documents(remove_contaminated_spans(docs, benchmark))
        == clean_counts + decontaminated_counts
    )


def test_job_matches_reference_sql(spark, sample_dir, docs, benchmark, tmp_path):
    long_text_suffix = " ".join(make_edge_case_rows()[4][1].split()[-12:])
    items = benchmark.union(
        make_df(spark, "item_id long, text string", [(6, long_text_suffix)])
    )
    edge_case_dir = write_tables(
        tmp_path, {"documents": docs.toArrow(), "benchmark": items.toArrow()}
    )
    for data_dir in (sample_dir, edge_case_dir):
        expected = plain_result("benchmark_contamination", read_tables(data_dir))
        assert any(row["contaminated"] for row in expected)
        assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "_extend", lambda hashes, word_ids: hashes + word_ids
    )
    items = pa.table({"item_id": ["1"], "text": [b"red green blue"]})
    index = decontamination._WindowIndex.of(items, window_words=3)
    matches = index.scan([b"blue green red", b"red green blue"], HashSet(index.hashes))
    assert matches.field("hit_words").to_pylist() == [[], [0, 1, 2]]


def test_empty_inputs_produce_no_contamination(spark, docs, benchmark):
    assert count_retained_documents(
        drop_contaminated(docs, benchmark.limit(0))
    ) == count_retained_documents(docs)
    assert (
        count_retained_documents(find_contamination(documents(spark, []), benchmark))
        == {}
    )


@pytest.mark.parametrize("index_bytes", [10_000, 100])
def test_removes_matches_created_by_span_removal(spark, benchmark, index_bytes):
    nested_text = (
        "start " + NUMBER_WORDS.replace("six", "six süße nameless Äpfel") + " end"
    )
    decontaminated = remove_contaminated_spans(
        documents(spark, [(1, nested_text)]), benchmark, 10, index_bytes
    )
    assert to_sorted_tuples(decontaminated, "text") == [("start  end",)]
