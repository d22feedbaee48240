"""Tests for atomic table publishing and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.errors import StorageError
from starloom.sources.monthly import MonthPartitionedTable
from starloom.sources.scratch import (
    release_materialized,
    materialize,
    get_checkpoint_dir,
    short_lived_results,
)
from starloom.sources.tables import read_table
from tests.support import Crash, make_df, to_sorted_tuples, unreadable

JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))
MONTHLY_TABLE = MonthPartitionedTable(
    "good", ["key"], "day", side_table="bad", reason="flaw"
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key string, value int", pairs)


@pytest.fixture
def dated(spark):
    return lambda *rows: make_df(spark, "key string, day date, flaw string", rows)


def test_failed_transaction_publishes_nothing(store, rows):
    with store.publish() as txn:
        txn.replace("a", rows(("x", 1)))
    with pytest.raises(Crash), store.publish() as txn:
        txn.replace("a", rows(("x", 2)))
        txn.replace("b", rows(("y", 2)))
        txn.marks["done"] = True
        raise Crash
    assert to_sorted_tuples(store.read("a")) == [("x", 1)]
    assert "b" not in store.snapshot() and not store.snapshot().marks


def test_snapshot_is_isolated_from_later_commits(store, rows):
    with store.publish() as txn:
        txn.replace("a", rows(("x", 1)))
    snapshot = store.snapshot()
    with store.publish() as txn:
        txn.replace("a", rows(("x", 2)))
    assert (
        to_sorted_tuples(snapshot.read("a"))
        == to_sorted_tuples(store.snapshot(1).read("a"))
        == [("x", 1)]
    )
    assert to_sorted_tuples(read_table(store.spark, store.root, "a")) == [("x", 2)]


def test_missing_table_or_version_raises_storage_error(store):
    with pytest.raises(StorageError, match="no table a"):
        store.read("a")
    with pytest.raises(StorageError, match="no version 3"):
        store.snapshot(3)


def test_rejects_path_traversal_in_table_name(store, rows):
    with pytest.raises(
        StorageError, match="not a valid table name"
    ), store.publish() as txn:
        txn.replace("../a", rows(("x", 1)))


def test_concurrent_write_conflict_fails_later_commit(store, rows):
    with pytest.raises(StorageError, match="another job"), store.publish() as slow_txn:
        slow_txn.replace("a", rows(("slower", 1)))
        with store.publish() as fast_txn:
            fast_txn.replace("a", rows(("faster", 1)))
    assert to_sorted_tuples(store.read("a")) == [("faster", 1)]


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(store, dated):
    existing_rows = [
        ("x", JANUARY, None),
        (None, JANUARY, None),
        ("y", MARCH, None),
        ("z", None, None),
    ]
    with store.publish() as txn:
        MONTHLY_TABLE.replace(txn, dated(*existing_rows))
    march_paths = [
        path for path in store.snapshot().folders("good") if "2024-03" in path
    ]
    with unreadable(march_paths), store.publish() as txn:
        assert to_sorted_tuples(
            MONTHLY_TABLE.matching(txn, dated(existing_rows[0])), "key"
        ) == [("x",)]
        MONTHLY_TABLE.revise(
            txn,
            dated(("x", FEBRUARY, None)),
            old=dated(existing_rows[0], existing_rows[3]),
        )
        MONTHLY_TABLE.revise(txn, dated((None, JANUARY.replace(day=1), None)))
    assert march_paths[0] in store.snapshot().folders("good")
    assert to_sorted_tuples(store.read("good")) == [
        ("x", FEBRUARY),
        ("y", MARCH),
        (None, date(2024, 1, 1)),
    ]


def test_first_upsert_partitions_unpartitioned_table_by_month(store, dated):
    with store.publish() as txn:
        txn.replace("a", dated(("x", JANUARY, "old"), ("y", MARCH, "old")))
        MonthPartitionedTable("a", ["key"], "day").revise(
            txn, dated(("x", JANUARY, "new"))
        )
    assert to_sorted_tuples(store.read("a"), "key", "flaw") == [
        ("x", "new"),
        ("y", "old"),
    ]
    assert len(store.snapshot().folders("a")) == 2


def test_incremental_read_scans_only_new_files(store, rows):
    for value in (1, 2):
        with store.publish() as txn:
            txn.append("a", rows(("x", value)))
    added_df = store.snapshot().read_added("a", after_version=1)
    assert to_sorted_tuples(added_df) == [("x", 2)]
    assert not set(added_df.inputFiles()) & set(
        store.snapshot(1).read("a").inputFiles()
    )


def test_upsert_moves_corrected_row_out_of_quarantine(store, dated):
    invalid_row = ("x", JANUARY, "late")
    with store.publish() as txn:
        MONTHLY_TABLE.revise(
            txn, dated(invalid_row, ("y", JANUARY, "late"), ("z", JANUARY, None))
        )
        MONTHLY_TABLE.revise(txn, dated(("x", JANUARY, None)), old=dated(invalid_row))
    assert to_sorted_tuples(store.read("good")) == [("x", JANUARY), ("z", JANUARY)]
    assert to_sorted_tuples(store.read("bad")) == [("y", JANUARY, "late")]


def test_csv_round_trip_preserves_values(spark, store):
    values = [
        'a "b", c',
        "two\nlines",
        "two\r\nlines",
        "c:\\",
        " padded ",
        "#1",
        "NA",
        "ç😀",
    ]
    values += ["ends in\r"]
    with store.publish() as txn:
        txn.replace(
            "a", make_df(spark, "no int, value string", enumerate(values)), "csv"
        )
    assert to_sorted_tuples(store.read("a")) == list(enumerate(values))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(uri.startswith(checkpoint_uri) for uri in files)


def test_cleanup_removes_only_results_materialized_in_scope(spark, store, rows):
    with store.publish() as txn:
        published_df = txn.replace("a", rows(("x", 1)))
    outer_scope_df = materialize(published_df)
    with short_lived_results():
        (temp_file,) = materialize(outer_scope_df).inputFiles()
        release_materialized(published_df)
    assert not Path(temp_file.removeprefix("file://")).exists()
    assert (
        to_sorted_tuples(outer_scope_df) == to_sorted_tuples(published_df) == [("x", 1)]
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
