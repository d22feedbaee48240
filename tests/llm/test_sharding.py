"""Tests for sharding: balanced sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from starloom.llm import queries
from starloom.llm.rows import with_position
from starloom.llm.sharding import assign_shards, build_group_edges, write_shards
from tests.llm.corpus import (
    documents,
    count_retained_documents,
    make_edge_case_rows,
    make_near_duplicate_rows,
)
from tests.support import index_by_key, to_dicts, make_df, read_tables, to_sorted_tuples


def get_shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_positions_are_contiguous_in_groups_spanning_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_col = when(col("id") % 3 > 0, col("id") % 7).alias("group")
    df = spark.range(900).select(group_col, (col("id") % 50).alias("value"))
    groups = defaultdict(list)
    result_df = with_position(df, ["group"], ["value"], "place")
    for group, position, value in to_sorted_tuples(
        result_df, "group", "place", "value"
    ):
        assert position == len(groups[group])
        groups[group].append(value)
    assert len(groups[None]) == 300 and all(
        values == sorted(values) for values in groups.values()
    )


def test_job_colocates_identical_texts_in_balanced_shards(spark, sample_dir):
    assignments = index_by_key(queries.shard_assignments(spark, sample_dir), "doc_id")
    shards_by_text = defaultdict(set)
    for doc in read_tables(sample_dir)["documents"].to_pylist():
        row = assignments[doc["doc_id"]]
        text = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        shards_by_text[text].add(row["shard"])
    assert len(shards_by_text) < len(assignments) and set(
        map(len, shards_by_text.values())
    ) == {1}
    sizes = get_shard_sizes(assignments.values())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )


def test_label_propagation_cuts_far_fewer_edges_than_hashing(spark):
    rng = random.Random(6)
    df = make_df(
        spark, "doc_id long, size long", [(n, rng.randint(5, 15)) for n in range(800)]
    )
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(800) for _ in range(5)
    ]
    edges_df = make_df(spark, "left long, right long", [*edges, (1, None), (2, 5000)])

    def count_cut_edges(max_passes):
        assignments = index_by_key(
            assign_shards(df, edges_df, 4, max_passes=max_passes), "doc_id"
        )
        sizes = get_shard_sizes(assignments.values())
        assert max(sizes.values()) < 1.04 * sizes.total() / 4
        return sum(
            assignments[src]["shard"] != assignments[dst]["shard"] for src, dst in edges
        )

    assert count_cut_edges(max_passes=6) < 0.3 * count_cut_edges(max_passes=0)


def test_splits_oversized_group_but_not_small_groups(spark):
    groups = [
        0 if n % 3 == 0 else n // 6 if n % 3 == 1 else None for n in range(6, 1206)
    ]
    df = make_df(spark, "doc_id long, group int", enumerate(groups)).withColumn(
        "size", lit(10)
    )
    assignments = to_dicts(assign_shards(df, build_group_edges(df, "group"), 8))
    assert all(1480 <= size <= 1520 for size in get_shard_sizes(assignments).values())
    shard_counts = Counter(
        group for group, _ in {(row["group"], row["shard"]) for row in assignments}
    )
    assert {group for group, num_shards in shard_counts.items() if num_shards > 1} == {
        0,
        None,
    }


def test_balances_shards_with_null_ids_null_sizes_and_skewed_ids(spark):
    rows = [(1, 10)] * 40 + [(None, 10)] * 39 + [(2, 10), (3, None)]
    edges_df = make_df(spark, "left long, right long", [(1, 2)])
    assignments = to_dicts(
        assign_shards(make_df(spark, "doc_id long, size long", rows), edges_df, 4)
    )
    assert len(assignments) == len(rows) and set(
        get_shard_sizes(assignments).values()
    ) == {200}


def test_writes_all_edge_case_rows(spark, tmp_path):
    path = str(tmp_path / "shards")
    write_shards(
        documents(spark, make_edge_case_rows()).withColumn("Shard", lit("x")),
        path,
        shards=3,
    )
    written_df = spark.read.parquet(path)
    assert count_retained_documents(written_df) == Counter(make_edge_case_rows())
    assert get_shard_sizes(
        to_dicts(written_df.withColumn("size", lit(1)))
    ).total() == len(make_edge_case_rows())


def test_handles_empty_input_and_rejects_zero_shards(spark):
    df = make_df(spark, "doc_id long, size long", [])
    assert assign_shards(df, build_group_edges(df, "size"), 8).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(df, build_group_edges(df, "size"), 0)


def test_preserves_rows_that_differ_only_in_extra_columns(spark, tmp_path):
    docs_df = make_near_duplicate_rows(spark)
    path = str(tmp_path / "shards")
    write_shards(docs_df, path, shards=2)
    assert to_sorted_tuples(
        spark.read.parquet(path), *docs_df.columns
    ) == to_sorted_tuples(docs_df)
