"""End-to-end CLI tests, from CSV ingestion to reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.cli import main
from starloom.sources.registry import SOURCES
from starloom.sources.store import STORE_SETTING
from tests.marketplace import make_clean_rows
from tests.support import csv_text, to_sorted_tuples


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, rows in make_clean_rows().items():
        text = csv_text([SOURCES[name].columns, *rows])
        (inbox_dir / f"shop_{name}_dataset.csv").write_bytes(text.encode())
    return str(inbox_dir)


def test_full_load_supports_queries_exports_and_reports(store, inbox, tmp_path, capsys):
    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    summary = run_cli(
        "full-load", inbox, store.root, "--strict", "--load-date", "2024-04-01"
    )
    assert summary.count("|OK") == 6
    assert "35.00" in run_cli(
        "sql", store.root, "select sum(price) from fact_sale_item"
    )
    assert "surrogate_key,payment_type,payment_installments" in run_cli(
        "export", store.root
    )
    assert "exports/dim_payment" in run_cli("tables", store.root)

    run_cli("job", "state_trade_flows", store.root, "--output", str(tmp_path / "flows"))
    flows = pq.read_table(tmp_path / "flows").to_pylist()
    assert to_sorted_tuples(flows, "seller_state", "customer_state", "revenue") == [
        ("AL", "SP", 35)
    ]


def test_nightly_load_continues_from_individually_run_phases(store, inbox, caplog):
    assert main(["stage", inbox, store.root]) == 0
    assert main(["reconcile", store.root]) == 0
    assert main(["warehouse", store.root]) == 0
    assert (
        main(["reload-table", "dim_seller", store.root, "--load-date", "2024-04-01"])
        == 0
    )
    new_items_csv = csv_text([SOURCES["order_items"].columns, ["o2", "2", "p1", "s1"]])
    Path(inbox, "sold_1.csv").write_bytes(new_items_csv.encode())
    Path(inbox, "sold_2.csv").touch()
    assert (
        main(["nightly-load", inbox, store.root, "--files", "order_items=sold_*"]) == 0
    )
    assert "sold_2.csv: the file has no header" in caplog.text
    keys = to_sorted_tuples(store.read("fact_sale_item"), "natural_key")
    assert keys == [("o1-1",), ("o1-2",), ("o2-1",), ("o2-2",)]


def test_streaming_job_resumes_from_target_store(store, odd_dir, configure):
    configure({STORE_SETTING: ""})
    for _ in range(2):
        assert (
            main(["job", "stream_dq_monitor", odd_dir, "--publish-to", store.root]) == 0
        )
        assert store.snapshot().version == 1


def test_date_option_is_accepted_only_by_date_dependent_jobs(odd_dir, capsys):
    assert main(["job", "dim_seller", odd_dir, "--date", "2031-05-06"]) == 0
    assert "2031-05-06" in capsys.readouterr().out
    assert main(["job", "dim_payment", odd_dir, "--date", "2031-05-06"]) == 1


def test_failure_is_logged_and_returns_nonzero_exit_code(store, caplog):
    assert main(["warehouse", store.root]) == 1
    assert "there is no table" in caplog.text
