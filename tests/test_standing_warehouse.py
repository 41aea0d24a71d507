"""Test a populated warehouse: late-arriving data, corrupted tables, single-model rebuilds and publishing."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    build_valid_rows,
    customer,
    order_row,
    inventory_row,
    values,
    write_feeds,
)
from tests.comparison import assert_matches_sql, run_sql
from tests.stops import Stopped, stop_before_writing
from tillhouse.catalog import all_queries
from tillhouse.cli import main
from tillhouse.definitions import get_standalone_sql
from tillhouse.plans.ingest import run_ingestion
from tillhouse.plans.layers import MODELS, TABLES_BY_LAYER
from tillhouse.plans.transform import TransformRun
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging

TODAY = date(2025, 6, 30)


def run_command(command, root, *extra_args):
    return main([command, "--warehouse", str(root), *extra_args])


def list_files(root):
    return {path.relative_to(root) for path in Path(root).rglob("*") if path.is_file()}


def parse_printed_locations(capsys):
    lines = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    return {name: Path(urlparse(location).path) for name, location in lines}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Return the warehouse root after a nightly run and a same-date rerun for a delivery 30 minutes later."""
    base_dir = tmp_path_factory.mktemp("standing")
    date_args = ("--run-date", str(TODAY))
    late_rows = {
        CUSTOMERS: [customer(101, f"{TODAY} 22:30")],
        ORDERS: [order_row("late", f"{TODAY} 22:30", customer_id=101)],
    }
    first_dir = write_feeds(base_dir / "1", build_valid_rows(TODAY))
    late_dir = write_feeds(base_dir / "2", late_rows)
    root = base_dir / "shop"
    assert (
        run_command(
            "nightly", root, *date_args, "--deliveries", first_dir, "--run-id", "first"
        )
        == 0
    )
    assert (
        run_command("ingest", root, "--deliveries", late_dir, "--run-id", "second") == 0
    )
    assert run_command("transform", root, *date_args, "--run-id", "again") == 0
    return root


@pytest.fixture
def standing(spark, original, tmp_path):
    return Warehouse(spark, str(shutil.copytree(original, tmp_path / "shop")))


def create_transform_run(warehouse, run_id):
    return TransformRun(Staging.over_warehouse(warehouse), warehouse, TODAY, run_id)


def test_all_layers_reconcile_after_same_date_rerun(standing):
    report = create_transform_run(standing, "compare").reconcile().collect()
    assert {
        (row.missing_keys, row.differing_keys, row.surplus_rows) for row in report
    } == {(0, 0, 0)}
    assert {row.staged_keys for row in report if row.source_table == "stg_orders"} == {
        101
    }
    assert (
        standing.table("marts", "fact_orders")
        .read()
        .filter("customer_sk IS NULL")
        .isEmpty()
    )


def test_reconcile_reports_rows_missing_from_snapshot_and_inventory_fact(standing):
    for name, predicate in {
        "customer_snapshot": "customer_id != 7",
        "fact_inventory": "snapshot_id != 's1'",
    }.items():
        standing.table("marts", name).replace(
            standing.table("marts", name).read().filter(predicate)
        )
    incomplete_df = (
        create_transform_run(standing, "compare").reconcile().filter("missing_keys > 0")
    )
    assert values(incomplete_df, "target_table", "missing_keys") == [
        ("customer_snapshot", 1),
        ("fact_inventory", 1),
    ]


def test_checks_and_reports_read_stored_tables_without_writing(
    spark, standing, tmp_path
):
    fact = standing.table("marts", "fact_orders")
    fact.replace(fact.read().union(fact.read()))
    new_rows = {ORDERS: [order_row("new", "2025-07-01", status="LOST")]}
    run_ingestion(standing, write_feeds(tmp_path / "more", new_rows), "more")
    files_before = list_files(standing.root)

    def run_query(name):
        return all_queries()[name](spark, standing.root)

    assert values(
        run_query("suite_fact_orders").filter("rule_no = 2"), "success", "unexpected"
    ) == [(False, 202)]
    assert values(
        run_query("column_tests_facts").filter("failures > 0"), "model", "test"
    ) == [("fact_orders", "unique")]
    assert {
        Path(file).parents[1].name
        for file in run_query("segment_revenue_mix").inputFiles()
    } == {"wide_orders"}
    assert run_query("unaccepted_values").count() == 1
    assert list_files(standing.root) == files_before


def test_rebuild_uses_stored_inputs_and_writes_only_selected_models(standing, tmp_path):
    new_rows = {
        ORDERS: [order_row("new", "2025-06-29")],
        INVENTORY: [inventory_row("s2", str(TODAY), stock_level=3)],
    }
    run_ingestion(standing, write_feeds(tmp_path / "more", new_rows), "more")
    files_before = list_files(standing.root)
    with stop_before_writing("fact_inventory"), pytest.raises(Stopped):
        create_transform_run(standing, "stopped").rebuild(["fact_inventory"])
    assert standing.table("marts", "fact_inventory").read().count() == 1

    model_args = ("--model", "wide_orders", "--model", "fact_inventory")
    assert (
        run_command("transform", standing.root, "--run-date", str(TODAY), *model_args)
        == 0
    )
    assert (
        values(standing.table("marts", "wide_orders").read(), "latest_stock_level")
        == [(3,)] * 101
    )
    written_tables = {
        path.parts[1] for path in list_files(standing.root) - files_before
    }
    assert written_tables & set(MODELS) == {"fact_inventory", "wide_orders"}
    with pytest.raises(ValueError, match="no model named fact_nothing"):
        create_transform_run(standing, "unknown").rebuild(["fact_nothing"])


def test_wide_orders_from_stored_facts_matches_sql_definition(
    spark, warehouse, awkward_dir
):
    run = TransformRun(
        Staging.over_folder(spark, awkward_dir).parsed_once(),
        warehouse,
        TODAY,
        "in two steps",
    )
    run.rebuild(
        set(MODELS)
        - {"wide_orders", "hub_order", "lnk_order_product", "customer_snapshot"}
    )
    run.rebuild(["wide_orders"])
    assert_matches_sql(
        warehouse.table("marts", "wide_orders").read(),
        get_standalone_sql("wide_orders"),
        awkward_dir,
    )


def test_external_readers_resolve_current_data_from_stable_location(
    standing, tmp_path, capsys
):
    assert (
        run_command("publish", standing.root, "--target", str(tmp_path / "public")) == 0
    )
    locations = parse_printed_locations(capsys)
    fact = standing.table("marts", "fact_orders")
    fact.replace(fact.read().filter("order_id = 'late'"))
    assert (
        run_command("publish", standing.root, "--target", str(tmp_path / "public")) == 0
    )
    assert parse_printed_locations(capsys) == locations and len(locations) == 20
    assert (
        pq.read_table(
            urlparse(locations["marts_fact_orders"].read_text()).path
        ).num_rows
        == 1
    )

    assert run_command("locate", standing.root) == 0
    assert pq.read_table(parse_printed_locations(capsys)["fact_orders"])[
        "order_id"
    ].to_pylist() == ["late"]


def test_published_catalog_matches_sql_definitions(spark, awkward_dir):
    catalog = values(all_queries()["warehouse_publish_run"](spark, awkward_dir))
    expected = []
    for layer, name in (
        (layer, name) for layer, names in TABLES_BY_LAYER.items() for name in names
    ):
        columns, rows = (
            run_sql(get_standalone_sql(name), awkward_dir)
            if name != "quarantine_log"
            else ([], [])
        )
        for index, (column, data_type) in enumerate(columns):
            expected.append(
                (
                    layer,
                    name,
                    column,
                    index + 1,
                    data_type,
                    len(rows),
                    sum(row[index] is None for row in rows),
                )
            )
    assert [entry for entry in catalog if entry[1] != "quarantine_log"] == sorted(
        expected
    )
    assert len(catalog) == len(expected) + 7
