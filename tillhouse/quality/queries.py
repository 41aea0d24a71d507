"""Data quality queries. They check a warehouse's stored tables, or first build them from a folder of raw tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import direct
from tillhouse.marts.dimensions import dim_date
from tillhouse.operators.concurrency import map_concurrently, run_concurrently
from tillhouse.operators.scratch import materialize
from tillhouse.periods import REPORT_DATE
from tillhouse.plans.layers import get_stored_table_reader
from tillhouse.quality.checkpoints import CHECKPOINTS, read_quarantine, run_checkpoint
from tillhouse.quality.column_tests import (
    ReadTable,
    accepted_values,
    get_failing_values,
    run_column_tests,
)
from tillhouse.quality.declared_tests import (
    DIMENSION_TESTS,
    FACT_TESTS,
    STAGING_TESTS,
    VAULT_TESTS,
)
from tillhouse.quality.history import backfill_history
from tillhouse.quality.monitoring import check_delivery_volumes
from tillhouse.quality.rules import select_checked_columns, evaluate_suite
from tillhouse.quality.suites import build_suites
from tillhouse.quality.triage import (
    find_inconsistent_refunds,
    find_orphan_references,
    find_duplicate_rows,
    validate_orders,
)
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, PRODUCTS, RETURNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import STAGING_VIEWS, Staging
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import VAULT_MODELS
from tillhouse.vocabulary import ORDER_STATUSES, RETURN_REASONS, WAREHOUSE_LOCATIONS


def _build_suite_report(name: str, df: DataFrame, as_of: date) -> DataFrame:
    suite = build_suites(as_of)[name]
    return evaluate_suite(materialize(select_checked_columns(df, suite)), suite)


def _make_staging_reader(spark: SparkSession, data_dir: str) -> ReadTable:
    """Return a reader that looks up staging tables by name, for checks that read each table once."""
    staging = Staging.open(spark, data_dir)
    return lambda name: staging.latest(STAGING_VIEWS[name])


def _make_working_copy_reader(staging: Staging) -> ReadTable:
    return lambda name: staging.working_copy(STAGING_VIEWS[name])


def _build_mart_report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build_mart: Callable[[Staging], DataFrame],
    as_of: date,
) -> DataFrame:
    if read_stored := get_stored_table_reader(spark, data_dir):
        return evaluate_suite(read_stored(name), build_suites(as_of)[name])
    return _build_suite_report(
        name, build_mart(Staging.over_folder(spark, data_dir)), as_of
    )


def _make_mart_reader(spark: SparkSession, data_dir: str, as_of: date) -> ReadTable:
    """Return a reader for the marts checkpoint tables, materialized with at least their checked columns."""
    if read_stored := get_stored_table_reader(spark, data_dir):
        return read_stored
    star_schema = direct.build_star_schema(Staging.over_folder(spark, data_dir))
    suites = build_suites(as_of)

    def materialize_mart(name: str) -> DataFrame:
        return materialize(
            select_checked_columns(star_schema.table(name), suites[name])
        )

    return map_concurrently(
        spark, CHECKPOINTS["marts_checkpoint"], materialize_mart
    ).__getitem__


def suite_stg_products(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check staged products: keys, names, prices, ratings, stock and volume."""
    return _build_suite_report(
        "stg_products", Staging.open(spark, data_dir).latest(PRODUCTS), as_of
    )


def suite_stg_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check staged customers: keys, well-formed and unique emails, and volume."""
    return _build_suite_report(
        "stg_customers", Staging.open(spark, data_dir).latest(CUSTOMERS), as_of
    )


def suite_stg_orders(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check staged orders: keys, statuses, dates, amounts, freshness and volume."""
    return _build_suite_report(
        "stg_orders", Staging.open(spark, data_dir).latest(ORDERS), as_of
    )


def suite_stg_returns(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check staged returns: keys, reasons, dates, refunds and freshness."""
    return evaluate_suite(
        Staging.open(spark, data_dir).latest(RETURNS),
        build_suites(as_of)["stg_returns"],
    )


def suite_fact_orders(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check the orders fact table: grain, dimension keys, statuses, revenue, freshness, history and volume."""
    return _build_mart_report(spark, data_dir, "fact_orders", direct.fact_orders, as_of)


def suite_fact_returns(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check the returns fact table: grain, customer keys, reasons, refund limits and freshness."""
    return _build_mart_report(
        spark, data_dir, "fact_returns", direct.fact_returns, as_of
    )


def suite_wide_orders(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check the wide table: grain, lookups, measures, labels, ranges and freshness."""
    return _build_mart_report(spark, data_dir, "wide_orders", direct.wide_orders, as_of)


def staging_checkpoint_run(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Validate the four staging tables, log failed rules to quarantine and return the result."""
    read_table = _make_working_copy_reader(Staging.open(spark, data_dir))
    return run_checkpoint(
        Warehouse.temporary(spark),
        "staging_checkpoint",
        read_table,
        as_of,
        f"checks {as_of}",
    )


def marts_checkpoint_run(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Validate the two fact tables and the wide table, log failed rules to quarantine and return the result."""
    read_table = _make_mart_reader(spark, data_dir, as_of)
    return run_checkpoint(
        Warehouse.temporary(spark),
        "marts_checkpoint",
        read_table,
        as_of,
        f"checks {as_of}",
    )


def quarantine_log(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run both checkpoints once, without a run ID, and return the quarantine table."""
    staging = Staging.open(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _, read_mart = run_concurrently(
        spark,
        lambda: run_checkpoint(
            warehouse, "staging_checkpoint", _make_working_copy_reader(staging), as_of
        ),
        lambda: _make_mart_reader(spark, data_dir, as_of),
    )
    run_checkpoint(warehouse, "marts_checkpoint", read_mart, as_of)
    return read_quarantine(warehouse)


def quality_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging rule's result at every daily load, with the start date of any ongoing failure."""
    return backfill_history(Staging.open(spark, data_dir), Warehouse.temporary(spark))


def column_tests_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each column test on the staging tables."""
    return run_column_tests(STAGING_TESTS, _make_staging_reader(spark, data_dir))


def column_tests_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each column test on the hubs, the satellites and the link."""
    if read_stored := get_stored_table_reader(spark, data_dir):
        return run_column_tests(VAULT_TESTS, read_stored)
    vault = Vault(Warehouse.temporary(spark))
    vault.load(
        Staging.open(spark, data_dir).parsed_once(), "all loads", models=VAULT_MODELS
    )
    return run_column_tests(
        VAULT_TESTS,
        {model.name: vault.read(model) for model in VAULT_MODELS}.__getitem__,
    )


def column_tests_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each column test on the three dimension tables."""
    if read_stored := get_stored_table_reader(spark, data_dir):
        return run_column_tests(DIMENSION_TESTS, read_stored)
    staging = Staging.open(spark, data_dir)
    tables = {
        "dim_customer": direct.dim_customer(staging),
        "dim_product": direct.dim_product(staging),
        "dim_date": dim_date(spark),
    }
    return run_column_tests(DIMENSION_TESTS, tables.__getitem__)


def column_tests_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each column test on the three fact tables."""
    read_table = (
        get_stored_table_reader(spark, data_dir)
        or direct.build_star_schema(Staging.over_folder(spark, data_dir)).table
    )
    return run_column_tests(FACT_TESTS, read_table)


def staging_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that fails a staging column test, with its row count."""
    return get_failing_values(STAGING_TESTS, _make_staging_reader(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses, return reasons and warehouse locations outside their allowed sets, with counts."""
    staging = Staging.open(spark, data_dir)
    feeds = {**STAGING_VIEWS, "fact_inventory": INVENTORY}
    tests = {
        "stg_orders": accepted_values("status", ORDER_STATUSES),
        "stg_returns": accepted_values("return_reason", RETURN_REASONS),
        "fact_inventory": accepted_values("warehouse_location", WAREHOUSE_LOCATIONS),
    }
    return get_failing_values(tests, lambda name: staging.latest(feeds[name])).drop(
        "test", "severity"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in orders and returns that have no parent in staging, with affected row counts."""
    return find_orphan_references(spark, _make_staging_reader(spark, data_dir))


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customers with a duplicate email address."""
    customers = Staging.open(spark, data_dir).latest(CUSTOMERS)
    return find_duplicate_rows(
        materialize(
            customers.select("customer_id", "email", "first_name", "last_name")
        ),
        "email",
    )


def orders_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders quarantined for failing a blocking test, with all failure reasons."""
    _, quarantined = validate_orders(
        Warehouse.temporary(spark), Staging.open(spark, data_dir).view
    )
    return quarantined


def refund_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose returns have an inconsistent amount, date or customer."""
    staging = Staging.open(spark, data_dir)
    return find_inconsistent_refunds(staging.latest(ORDERS), staging.latest(RETURNS))


def feed_delivery_volumes(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return row counts per feed and load, flagging missing loads and volume anomalies."""
    return check_delivery_volumes(Staging.open(spark, data_dir).raw, as_of)
