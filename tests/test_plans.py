"""Test the physical plan properties that let jobs scale to large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import customer, order_row, product, build_staging
from tillhouse.marts import direct, wide
from tillhouse.marts.incremental import merge_order_fact
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize
from tillhouse.quality.column_tests import run_column_tests
from tillhouse.quality.declared_tests import STAGING_TESTS
from tillhouse.quality.rules import evaluate_suite
from tillhouse.quality.suites import build_suites
from tillhouse.sources.delimited import parse_valid_rows, read_archived_lines
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, PRODUCTS
from tillhouse.staging.layer import Staging
from tillhouse.stores.layouts import SALES
from tillhouse.vault.loading import Vault

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def staging(spark, awkward_dir):
    return Staging.over_folder(spark, awkward_dir)


def test_staging_parses_once_and_partially_deduplicates_before_single_shuffle(
    staging, plan_of
):
    plan = plan_of(staging.view("stg_orders").filter("total_amount > 0"))
    assert plan.count("from_json") == plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan.partition("Exchange")[2])


def test_unused_field_conversions_are_pruned(staging, plan_of):
    assert "decimal(10,2)" not in plan_of(
        staging.latest(ORDERS).select("order_id", "status")
    )


def test_load_range_filter_is_applied_before_parsing(staging, plan_of):
    plan = plan_of(staging.between_loads(after=date(2025, 3, 31)).versions(ORDERS))
    assert re.search(
        r"Filter .*ingested_at.* >= 2025-04-01 00:00", plan.partition("from_json")[2]
    )


def test_load_range_filter_is_pushed_down_to_parsed_file_scan(staging, plan_of):
    plan = plan_of(
        staging.parsed_once().between_loads(after=date(2025, 3, 31)).ids(ORDERS)
    )
    assert "GreaterThan(load_day,2025-03-31)" in plan
    assert "ReadSchema: struct<order_id:string,load_day:date>" in plan


def test_wide_table_avoids_single_partition_and_broadcasts_only_dim_date(
    staging, plan_of, configure
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(direct.wide_orders(staging))
    assert not re.search(
        "SinglePartition|NestedLoop|CartesianProduct|Python|from_json", plan
    )
    (broadcast,) = plan.split("BroadcastExchange")[1:]
    assert re.search("Range|FileScan", broadcast).group() == "Range"


def test_wide_table_shuffles_orders_three_times_and_splits_skewed_keys(
    spark, plan_of, configure
):
    skewed_key = "if(id % 3 = 0, 1, id % 500)"
    orders = spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS order_id",
        f"{skewed_key} AS customer_id",
        f"{skewed_key} AS product_id",
        f"date_add('2024-01-01', int({skewed_key})) AS order_date",
        *(
            "'PENDING' AS status",
            "decimal(id % 99) AS total_amount",
            "0 AS is_returned",
        ),
        *("date(NULL) AS return_date", "'' AS return_reason", "0.0 AS refund_amount"),
    )
    dimension_rows = {
        CUSTOMERS: [customer(1, "2024-01-01")],
        PRODUCTS: [product(1, "2024-01-01")],
    }
    star = direct.build_star_schema(build_staging(spark, dimension_rows))
    configure(NO_BROADCAST_CONF | SKEW_JOIN_CONF)
    context = wide.EnrichmentContext(
        star.customers, star.products, star.calendar, star.staging.latest(INVENTORY)
    )
    wide_df = wide.wide_orders(materialize(orders), context)
    assert wide_df.toArrow().num_rows == 60_000

    # Orders are the left side of every join, so their branch of the plan comes first and ends at the first scan.
    orders_branch = plan_of(wide_df).partition("FileScan")[0]
    assert orders_branch.count("Exchange") == 3 and "_slice" in orders_branch
    assert orders_branch.count("skew=true") == 2


def test_incremental_loads_and_merges_prefilter_stored_tables_before_shuffling(
    spark, warehouse, data_root, plan_of, configure, monkeypatch
):
    def load(staging, run_id, since=None):
        Vault(warehouse, on_time=True).load(staging, run_id)
        merge_order_fact(warehouse, staging, run_id, since=since)

    load(Staging.over_folder(spark, str(data_root / "sf0.01")).parsed_once(), "all")
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    configure({"spark.sql.autoBroadcastJoinThreshold": "8KB"})
    daily_batch = {
        CUSTOMERS: [customer(1, "2025-08-01")],
        ORDERS: [order_row("new", "2025-08-01")],
    }
    load(build_staging(spark, daily_batch), "one day", since=date(2025, 7, 31))

    prefiltered_tables = set()
    for lines in (plan_of(df).splitlines() for df in written_dfs):
        for index, line in enumerate(lines):
            scan_match = re.search(
                r"FileScan.*/(hub_order|lnk_\w+|sat_customer\w+|customer_snapshot|fact_\w+)/",
                line,
            )
            # Skip the link's rejected partition: it holds versions with unresolved products, which are load input.
            if scan_match and "rejected=true" not in line:
                first_join_or_exchange = next(
                    node
                    for node in lines[index::-1]
                    if re.search("Exchange|Join", node)
                )
                assert re.search("BroadcastHashJoin.*LeftSemi", first_join_or_exchange)
                prefiltered_tables.add(scan_match[1])
    assert len(prefiltered_tables) == 5


def test_suite_uses_one_scan_plus_one_per_uniqueness_rule(staging, plan_of):
    plan = plan_of(
        evaluate_suite(
            staging.working_copy(ORDERS), build_suites(date(2025, 6, 30))["stg_orders"]
        )
    )
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<order_id:string>" in plan


def test_layer_column_tests_share_one_scan_per_table(staging, plan_of):
    assert plan_of(run_column_tests(STAGING_TESTS, staging.view)).count(
        "FileScan"
    ) == len(STAGING_TESTS)


def test_delimited_parsing_converts_only_selected_columns(spark, awkward_dir, plan_of):
    plan = plan_of(
        parse_valid_rows(read_archived_lines(spark, awkward_dir, SALES), SALES).select(
            "ss_quantity"
        )
    )
    assert (
        "AS ss_quantity" in plan
        and "ss_net_paid" not in plan
        and "Exchange" not in plan
    )


def test_skewed_key_is_split_when_aggregate_is_joined_back(spark, plan_of, configure):
    df = materialize(
        spark.range(0, 240_000, 1, 8).selectExpr(
            "if(rand(1) < 1 / 3, 0, id) AS key", "uuid() AS text"
        )
    )
    configure(NO_BROADCAST_CONF | SKEW_JOIN_CONF)
    totals_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum("count"), F.max("text")
    )
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)
