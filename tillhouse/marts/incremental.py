"""Maintain the order fact table with incremental upserts instead of full rebuilds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from tillhouse.marts.dimensions import dim_date
from tillhouse.marts.facts import (
    ORDER_FACT_COLUMNS,
    fact_orders,
    resolve_foreign_keys,
    with_return_flag,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.merging import merge, merge_action, read_with_merge_action
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, RETURNS, Feed
from tillhouse.sources.tables import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.staging.models import latest

# Stored rows retain their source ids, even if unmatched, so late-arriving customers and products
# can be resolved without rereading old order documents.
_SOURCE_ID_COLUMNS = {
    "customer_id": "named_customer_id",
    "product_id": "named_product_id",
}
_DOCUMENT_COLUMNS = (
    *_SOURCE_ID_COLUMNS.values(),
    "order_date",
    "total_amount",
    "status",
)
_STORED_COLUMNS = (*ORDER_FACT_COLUMNS, *_SOURCE_ID_COLUMNS.values())


def get_merged_order_fact_table(warehouse: Warehouse) -> KeyedTable:
    """Return the target table of `merge_order_fact`."""
    return warehouse.keyed_table("marts", "fact_orders_merged", ["order_id"])


def merge_order_fact(
    warehouse: Warehouse, staging: Staging, run_id: str, *, since: date | None = None
) -> DataFrame:
    """Upsert changes into `fact_orders_merged` and return the table with each row's merge action for this run.

    The table must already reflect every document loaded through `since`. Later documents determine which
    orders are affected; only those are compared, and only changed rows are written. Feeds are read several
    times, so `staging` should already be parsed.
    """
    table = get_merged_order_fact_table(warehouse)
    if not table.exists():
        flagged_orders = with_return_flag(
            staging.latest(ORDERS).withColumnsRenamed(_SOURCE_ID_COLUMNS),
            staging.latest(RETURNS),
        )
        initial_load = _build_fact_rows(
            flagged_orders, staging.ids(CUSTOMERS), staging.ids(PRODUCTS)
        )
        merge(table, initial_load.withColumn("merge_action", lit("inserted")), run_id)
    elif not table.has_run(run_id):
        merge(
            table, _changes(table, staging, staging.between_loads(after=since)), run_id
        )
    return read_with_merge_action(table, run_id).drop(*_SOURCE_ID_COLUMNS.values())


def _build_fact_rows(
    flagged_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    with_ids = flagged_orders.withColumns(
        {key: col(source_col) for key, source_col in _SOURCE_ID_COLUMNS.items()}
    )
    resolved_orders = resolve_foreign_keys(with_ids, customers, products)
    return fact_orders(
        resolved_orders,
        dim_date(flagged_orders.sparkSession),
        *_SOURCE_ID_COLUMNS.values(),
        *extra_cols,
    )


def _find_affected_order_ids(
    table: KeyedTable, staging: Staging, new_loads: Staging
) -> DataFrame:
    """Find ids of orders affected by a new document, any version of a changed return, or a late-arriving dimension."""

    def find_late_matches(feed: Feed, surrogate_key: str) -> DataFrame:
        key = feed.key.name
        unmatched_orders = (
            table.ever_written()
            .filter(isnull(surrogate_key))
            .withColumnRenamed(_SOURCE_ID_COLUMNS[key], key)
        )
        return filter_by_keys(unmatched_orders, materialize(new_loads.ids(feed)), key)

    affected_dfs = run_concurrently(
        staging.spark,
        lambda: new_loads.versions(ORDERS, fields=()),
        lambda: filter_by_keys(
            staging.versions(RETURNS), materialize(new_loads.ids(RETURNS)), "return_id"
        ),
        lambda: find_late_matches(CUSTOMERS, "customer_sk"),
        lambda: find_late_matches(PRODUCTS, "product_sk"),
    )
    return materialize(
        union_all(df.select("order_id") for df in affected_dfs).distinct()
    )


def _changes(table: KeyedTable, staging: Staging, new_loads: Staging) -> DataFrame:
    """Return rows that are new or differ from their stored version (`was`), each with its `merge_action`."""
    row_struct = struct(*_STORED_COLUMNS)
    incoming_orders = new_loads.latest(ORDERS).withColumnsRenamed(_SOURCE_ID_COLUMNS)
    latest_value_exprs = (
        f"if(sent IS NULL, was.{name}, sent.{name}) AS {name}"
        for name in _DOCUMENT_COLUMNS
    )
    affected_orders = materialize(
        table.rows_with(_find_affected_order_ids(table, staging, new_loads))
        .select("order_id", row_struct.alias("was"))
        .join(
            incoming_orders.select(
                "order_id", struct(*_DOCUMENT_COLUMNS).alias("sent")
            ),
            "order_id",
            "full",
        )
        .selectExpr("order_id", "was", *latest_value_exprs)
    )

    def get_matching_ids(feed: Feed) -> DataFrame:
        key = feed.key.name
        return filter_by_keys(
            staging.versions(feed, ()),
            affected_orders.withColumnRenamed(_SOURCE_ID_COLUMNS[key], key),
            key,
        ).select(key)

    all_returns = staging.versions(RETURNS, ["order_id"])
    affected_return_ids = materialize(
        filter_by_keys(all_returns, affected_orders, "order_id")
        .select("return_id")
        .distinct()
    )
    flagged_orders = with_return_flag(
        affected_orders,
        latest(filter_by_keys(all_returns, affected_return_ids, "return_id"), RETURNS),
    )
    fact_changed = struct(*ORDER_FACT_COLUMNS) != struct(
        *(f"was.{name}" for name in ORDER_FACT_COLUMNS)
    )
    return (
        _build_fact_rows(
            flagged_orders,
            get_matching_ids(CUSTOMERS).distinct(),
            get_matching_ids(PRODUCTS).distinct(),
            "was",
        )
        .filter(~row_struct.eqNullSafe(col("was")))
        .select(*_STORED_COLUMNS, merge_action(isnull("was"), fact_changed))
    )
