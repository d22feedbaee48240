"""Tests for source mixing: hand-computed targets, sampling rates and sampling accuracy."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, current_timestamp, spark_partition_id

from starloom.errors import SPARK_ERRORS
from starloom.llm import queries
from starloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix, word_count
from tests.llm.corpus import (
    documents,
    count_retained_documents,
    make_edge_case_rows,
    generate_text,
    make_near_duplicate_rows,
)
from tests.support import (
    index_by_key,
    to_dicts,
    evaluate_expression,
    make_df,
    read_tables,
    to_sorted_tuples,
)


def make_weights_df(spark, weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " a\tb\x0bc\r\n", "a\u00a0b\x1cc d"]
    assert evaluate_expression(spark, word_count, texts) == [0, 0, 3, 1]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", None, source) for source in ("a", None, "B", "é", "", "a")]
    )
    weights = dict(to_sorted_tuples(assign_cyclic_weights(docs, (1, 2, 3))))
    assert weights == {"": 1, "B": 2, "a": 3, "é": 1, None: 2}


def test_rates_are_exponential_in_size_and_meet_redistributed_targets(spark):
    source_sizes = {
        "hot": 60_000,
        "mid": 20_000,
        None: 10_000,
        "tiny": 1000,
        "unwanted": 9000,
    }
    rng, rows = random.Random(4), []
    for source, remaining in source_sizes.items():
        while remaining:
            size = min(remaining, math.ceil(rng.lognormvariate(4, 1.2)))
            rows.append((len(rows), str(size), None, source))
            remaining -= size
    weights = make_weights_df(
        spark, {"hot": 1, "mid": 2, None: 2, "tiny": 3, "absent": 9}
    )
    plan = to_dicts(plan_mix(documents(spark, rows), weights, size=col("text")))
    # "tiny" is capped at 3,000. The null source only reaches its cap once that excess is
    # redistributed, and the remainder is split 1:2 between "hot" and "mid".
    targets = {
        "hot": 67_000 / 3,
        "mid": 134_000 / 3,
        None: 30_000,
        "tiny": 3000,
        "unwanted": 0,
    }
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            source_sizes[source],
            pytest.approx(target),
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            target, abs=10
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= 3
            for row in source_rows
        )
        tilt_coefficients = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 0 < row["rate"] < 3
        ]
        assert tilt_coefficients == pytest.approx(
            tilt_coefficients[:1] * len(tilt_coefficients)
        )


def test_job_meets_targets_within_tolerance_and_is_deterministic(
    spark, sample_dir, configure
):
    mix = index_by_key(queries.source_mix(spark, sample_dir), "doc_id")
    rows_by_source = defaultdict(list)
    for doc in read_tables(sample_dir)["documents"].to_pylist():
        assert mix[doc["doc_id"]]["size"] == len(doc["text"].encode().split())
        rows_by_source[doc["source"]].append(mix[doc["doc_id"]])
    weights = {
        source: index % 3 + 1 for index, source in enumerate(sorted(rows_by_source))
    }
    size_per_weight = sum(row["size"] for row in mix.values()) / sum(weights.values())
    for source, source_rows in rows_by_source.items():
        assert source_rows[0]["target"] == pytest.approx(
            size_per_weight * weights[source]
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            source_rows[0]["target"], rel=0.01
        )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert index_by_key(queries.source_mix(spark, sample_dir), "doc_id") == mix


def test_equal_size_and_duplicate_rows_are_rounded_individually(spark):
    rows = [(1, "same text", None, "a")] * 100 + [
        (n, generate_text(n, 2), None, "b") for n in range(100)
    ]
    doc_counts = count_retained_documents(
        mix_sources(documents(spark, rows), make_weights_df(spark, {"a": 1, "b": 3}))
    )
    assert doc_counts.pop(rows[0]) == 50
    assert Counter(doc_counts.values()) == {1: 50, 2: 50}


def test_skewed_row_replication_is_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.rows.REPEATS_PER_TASK", 20)
    rows = [(-1, "same text", None, "a")] * 600 + [
        (n, generate_text(n, 2), None, "a") for n in range(300)
    ]
    mixed = mix_sources(
        documents(spark, rows), make_weights_df(spark, {"a": 1}), share=2
    )
    assert count_retained_documents(mixed) == Counter(rows * 2)
    copies_per_task = Counter(
        to_sorted_tuples(mixed.select("doc_id", spark_partition_id().alias("task")))
    )
    assert max(copies_per_task.values()) <= 1200 / 4


def test_mixing_handles_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    doc_counts = count_retained_documents(
        mix_sources(docs, assign_cyclic_weights(docs, [1]), share=5, max_copies=2)
    )
    non_blank_rows = [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    assert doc_counts == Counter(make_edge_case_rows() + non_blank_rows)


def test_empty_input_produces_empty_mix(spark):
    empty_docs = documents(spark, [])
    assert (
        count_retained_documents(
            mix_sources(empty_docs, assign_cyclic_weights(empty_docs, (1, 2, 3)))
        )
        == {}
    )


def test_preserves_extra_columns_of_near_duplicate_rows(spark):
    docs = make_near_duplicate_rows(spark)
    mixed = mix_sources(docs, assign_cyclic_weights(docs, [1]), share=2)
    assert to_sorted_tuples(mixed) == to_sorted_tuples(docs.union(docs))


def test_raises_when_rows_change_between_reads(spark):
    docs = make_near_duplicate_rows(spark).withColumn("seen", current_timestamp())
    with pytest.raises(SPARK_ERRORS, match="changed between two reads"):
        mix_sources(docs, make_weights_df(spark, {"web": 1})).collect()
