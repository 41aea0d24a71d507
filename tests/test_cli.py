"""End-to-end CLI tests, from ingesting two daily deliveries to querying the warehouse. All test data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    build_valid_rows,
    customer,
    order_row,
    write_feed,
    write_feeds,
)
from tillhouse.cli import main
from tillhouse.sources.feeds import CUSTOMERS, ORDERS
from tillhouse.stores.layouts import LAYOUTS


def run(command, *more, **options):
    flags = (
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    )
    return main([command, *more, *flags])


def read_stdout(capsys):
    return capsys.readouterr().out.replace(" ", "")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse from two daily runs. The second includes an invalid order and one past the load cutoff."""
    base_dir = tmp_path_factory.mktemp("cli")
    deliveries = {
        "2025-06-29": build_valid_rows(date(2025, 6, 29)),
        "2025-06-30": {
            CUSTOMERS: [customer(1, "2025-06-30", email="moved@shop.example")],
            ORDERS: [
                order_row("bad", "2025-06-30", status="LOST"),
                order_row("tomorrow", "2025-06-30 23:30"),
            ],
        },
    }
    for day, rows in deliveries.items():
        write_feeds(base_dir / day, rows)
        assert (
            run(
                "ingest",
                warehouse=base_dir / "warehouse",
                deliveries=base_dir / day,
                run_id=day,
            )
            == 0
        )
        assert run("transform", warehouse=base_dir / "warehouse", run_date=day) == 0
    return base_dir / "warehouse"


def test_sql_reads_tables_as_of_latest_load(built, tmp_path):
    statement = """SELECT count(*) AS orders, count_if(email LIKE 'moved%') AS moved,
        (SELECT count(valid_to) FROM marts_customer_snapshot) AS closed_versions FROM marts_wide_orders"""
    assert run("sql", statement, warehouse=built, output=tmp_path / "out") == 0
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"orders": 101, "moved": 2, "closed_versions": 1}
    ]


def test_reconcile_fails_only_when_load_is_pending(built):
    assert run("reconcile", warehouse=built, run_date="2025-06-30") == 0
    assert run("reconcile", warehouse=built, run_date="2025-07-01") == 1


def test_failed_checkpoint_exits_zero_unless_strict(built):
    options = {"warehouse": built, "run_date": "2025-06-30", "run_id": "by hand"}
    assert run("checkpoint", "staging_checkpoint", **options) == 0
    assert run("checkpoint", "staging_checkpoint", "--strict", **options) == 1


def test_prints_failing_values(built, capsys):
    assert run("test", "--values", warehouse=built) == 1
    assert "LOST" in capsys.readouterr().out
    assert run("test", layer="vault", warehouse=built) == 0


def test_screen_quarantines_invalid_order(built, capsys):
    assert run("screen", warehouse=built) == 0
    assert "|status|1|" in read_stdout(capsys)
    assert (
        run("sql", "SELECT count(*) FROM staging_orders_accepted", warehouse=built) == 0
    )
    assert "|101|" in read_stdout(capsys)


def test_incremental_merge_upserts_only_changed_rows(built, capsys):
    assert run("merge", warehouse=built, run_date="2025-06-29") == 0
    assert "|fact_orders_merged|inserted|100|" in read_stdout(capsys)
    assert run("merge", warehouse=built, run_date="2025-06-30", since="2025-06-29") == 0
    changes = [
        line
        for line in read_stdout(capsys).splitlines()
        if "inserted" in line or "updated" in line
    ]
    assert sorted(changes) == [
        "|fact_orders_merged|inserted|1|",
        "|sat_customer_details_current|updated|1|",
    ]


def test_query_reads_from_warehouse(built, capsys):
    assert run("query", "unaccepted_values", data=built) == 0
    assert "|stg_orders|status|LOST|1|" in read_stdout(capsys)


def test_failed_quality_gate_exits_nonzero(built, capsys):
    assert (
        run(
            "transform",
            "--gated",
            warehouse=built,
            run_date="2025-06-30",
            run_id="gated",
        )
        == 1
    )
    assert "skipped" in capsys.readouterr().out


def test_lists_previous_run_marts_as_superseded(built, capsys):
    assert run("superseded", warehouse=built) == 0
    tables = [Path(line).parent.name for line in capsys.readouterr().out.splitlines()]
    assert (
        "wide_orders" in tables
        and "hub_order" not in tables
        and "raw_orders" not in tables
    )


def test_query_reads_from_directory_with_as_of_date(spark, tmp_path, capsys):
    data_dir = write_feeds(tmp_path, {ORDERS: [order_row("o1", "2025-01-01")]})
    assert (
        run("query", "feed_delivery_volumes", data=data_dir, date="as_of=2025-01-03")
        == 0
    )
    assert capsys.readouterr().out.count("missing") == 2


def test_bulk_load(warehouse, tmp_path, capsys):
    for layout in LAYOUTS:
        (tmp_path / layout.folder).mkdir()
        (tmp_path / layout.folder / "lines.dat").write_bytes(b"header\r\n1\r\n")
    assert (
        run("bulk-load", warehouse=warehouse.root, files=tmp_path, line_end="crlf") == 0
    )
    assert read_stdout(capsys).count("|2|1|1|") == len(LAYOUTS)
    assert (
        run(
            "sql",
            "SELECT line_no, bad_value FROM rejected_bulk_item",
            warehouse=warehouse.root,
        )
        == 0
    )
    assert "|1|header|" in read_stdout(capsys)
    assert run("query", "bulk_load_rejects", data=warehouse.root) == 0
    assert read_stdout(capsys).count("|lines.dat|1|header|") == len(LAYOUTS)
    assert run("query", "bulk_reference_check", data=warehouse.root) == 0
    assert "|ss_sold_date_sk|d_date_sk|1|0|0|0|" in read_stdout(capsys)


def test_stream_stops_after_processing_available_data(warehouse, tmp_path, capsys):
    write_feed(
        tmp_path / "inbox" / ORDERS.table / "first.parquet",
        ORDERS,
        [order_row("o1", "2025-01-01")],
    )
    assert (
        run("stream", "hub_order", warehouse=warehouse.root, inbox=tmp_path / "inbox")
        == 0
    )
    assert (
        run("sql", "SELECT order_bk FROM live_hub_order", warehouse=warehouse.root) == 0
    )
    assert "o1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [[], ["--conf", "no value", "superseded"], ["query", "unknown", "--raw", "x"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
