"""Test the transform job: failure recovery, single-layer runs and quality gates."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import build_valid_rows, product, build_staging, values
from tests.comparison import assert_matches_sql
from tests.stops import Stopped, stop_before_writing
from tillhouse.definitions import get_standalone_sql
from tillhouse.plans.layers import TABLES_BY_LAYER, read_table
from tillhouse.plans.transform import TransformRun
from tillhouse.sources.feeds import PRODUCTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging

TODAY = date(2025, 6, 30)


def list_committed_dirs(warehouse):
    return {marker.parent for marker in Path(warehouse.root).rglob("_SUCCESS")}


def test_run_recovers_from_two_failures_and_writes_each_table_once(
    spark, warehouse, awkward_dir
):
    def run_transform():
        return TransformRun(
            staging, Warehouse(spark, warehouse.root), TODAY, "tonight"
        ).run()

    staging = Staging.over_folder(spark, awkward_dir).parsed_once()
    for table in ("sat_product_details", "fact_returns"):
        with stop_before_writing(table), pytest.raises(Stopped):
            run_transform()
    assert_matches_sql(
        run_transform(), get_standalone_sql("transform_daily_run"), awkward_dir
    )

    written_tables = [folder.parent.name for folder in list_committed_dirs(warehouse)]
    for name in (*TABLES_BY_LAYER["vault"], *TABLES_BY_LAYER["marts"]):
        assert written_tables.count(name) == 1
        assert_matches_sql(
            read_table(staging, warehouse, name), get_standalone_sql(name), awkward_dir
        )

    dirs_before = list_committed_dirs(warehouse)
    run_transform()
    assert list_committed_dirs(warehouse) == dirs_before


def test_run_builds_only_selected_layer(spark, warehouse):
    report_df = TransformRun(
        build_staging(spark, build_valid_rows(TODAY)), warehouse, TODAY, "vault only"
    ).run(["vault"])
    assert {row.table_name for row in report_df.collect()} == set(
        TABLES_BY_LAYER["vault"]
    )
    assert [folder.name for folder in Path(warehouse.root).iterdir()] == ["vault"]


def test_warnings_do_not_fail_quality_gates(spark, warehouse):
    report_df = TransformRun(
        build_staging(spark, build_valid_rows(TODAY)), warehouse, TODAY, "gated"
    ).run_gated()
    assert values(report_df) == [
        (1, "staging", "passed", 32, 1, 0),
        (2, "vault", "passed", 35, 0, 0),
        (3, "marts", "passed", 61, 0, 0),
    ]


def test_failed_vault_quality_gate_skips_marts(spark, warehouse):
    rows = build_valid_rows(TODAY)
    rows[PRODUCTS].append(product(1, "2025-01-01", price=0))
    report_df = TransformRun(
        build_staging(spark, rows), warehouse, TODAY, "gated"
    ).run_gated()
    assert values(report_df)[1:] == [
        (2, "vault", "failed", 34, 0, 1),
        (3, "marts", "skipped", None, None, None),
    ]
    assert not Path(warehouse.root, "marts").exists()
