"""Find the rows and values that fail data quality checks, for triage and remediation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tillhouse.functions.measures import as_money
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize
from tillhouse.quality.column_tests import ReadTable, with_failed_rules
from tillhouse.quality.declared_tests import STAGING_TESTS
from tillhouse.quality.rules import find_duplicate_values
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.tables import ValidatedTable
from tillhouse.sources.warehouse import Warehouse

# Maps each order column to the rule name reported when it fails a blocking test.
ORDER_RULE_NAMES = {
    "total_amount": "amount",
    "customer_id": "customer",
    "order_date": "date",
    "status": "status",
}

# Foreign keys between staging tables, as (child table, join key, parent table).
STAGED_REFERENCES = (
    ("stg_orders", "customer_id", "stg_customers"),
    ("stg_orders", "product_id", "stg_products"),
    ("stg_returns", "order_id", "stg_orders"),
    ("stg_returns", "customer_id", "stg_customers"),
)


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null `key` missing from `parent_df`, with its row count and first and last ingestion times."""
    key_stats = (
        child_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    orphans = key_stats.join(parent_df.select(key), key, "left_anti")
    return orphans.select(
        col(key).cast("string").alias("missing_id"), *key_stats.columns[1:]
    )


def find_orphan_references(spark: SparkSession, read_table: ReadTable) -> DataFrame:
    """Run `find_orphan_keys` on every staging foreign key, labeling the results with `model` and `column_name`."""

    def materialize_ids(name: str) -> DataFrame:
        df = read_table(name)
        return materialize(
            df.select(
                *(column for column in df.columns if column.endswith("_id")),
                "ingested_at",
            )
        )

    ids = map_concurrently(
        spark,
        {name for child, _, parent in STAGED_REFERENCES for name in (child, parent)},
        materialize_ids,
    )
    return union_all(
        find_orphan_keys(ids[child], ids[parent], key).selectExpr(
            f"'{child}' AS model", f"'{key}' AS column_name", "*"
        )
        for child, key, parent in STAGED_REFERENCES
    )


def find_duplicate_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows of a materialized table with a duplicate `column` value, adding its count as `sharing_rows`."""
    return lookup_join(df, find_duplicate_values(df, column), [column], how="inner")


def get_accepted_orders_table(warehouse: Warehouse) -> ValidatedTable:
    """Return the table of orders that passed `validate_orders`."""
    return warehouse.screened_table("staging", "orders_accepted", ORDERS.staged_schema)


def validate_orders(
    warehouse: Warehouse, read_table: ReadTable, run_id: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the staged orders into `orders_accepted` and `orders_quarantined`, and return both tables.

    An order that fails any blocking staging column test is quarantined with all of its failure reasons.
    """
    checked_orders = with_failed_rules(
        read_table("stg_orders"),
        STAGING_TESTS["stg_orders"],
        read_table,
        ORDER_RULE_NAMES,
    )
    accepted = get_accepted_orders_table(warehouse)
    accepted.replace(
        checked_orders.withColumn("rejected", col("broken_rules") != ""), run_id
    )
    quarantined = warehouse.table("staging", "orders_quarantined")
    quarantined.replace(
        accepted.side(rejected=True, schema=checked_orders.schema), run_id
    )
    return accepted.read(), quarantined.read()


def find_inconsistent_refunds(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Find orders refunded above their amount, returned before they were placed, or returned by another customer.

    Returns are aggregated per order first, so the join is one-to-one.
    """
    returns_per_order = returns.groupBy("order_id").agg(
        count("*").alias("return_count"),
        as_money(F.sum("refund_amount")).alias("refund_total"),
        F.min("return_date").alias("first_return"),
        F.min("customer_id").alias("least_returner"),
        F.max("customer_id").alias("greatest_returner"),
    )
    return (
        orders.join(returns_per_order, "order_id")
        .selectExpr(
            "order_id",
            "total_amount",
            "return_count",
            "refund_total",
            "(refund_total > total_amount) IS TRUE AS over_refunded",
            "(first_return < order_date) IS TRUE AS returned_before_order",
            "(least_returner != customer_id OR greatest_returner != customer_id) IS TRUE AS other_customer",
        )
        .filter("over_refunded OR returned_before_order OR other_customer")
    )
