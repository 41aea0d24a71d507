"""The order, return and inventory fact tables.

Fact rows with an unmatched foreign key are never dropped; their dimension key is set to null instead.
`customers` and `products` may be the dimensions or any table with unique ids. Surrogate keys are
hashes of the ids, so the joins carry only ids and the hashes are computed last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillhouse.functions.hashing import hash_key
from tillhouse.functions.labels import stock_flags
from tillhouse.functions.measures import flag
from tillhouse.marts.dimensions import with_calendar
from tillhouse.operators.joins import (
    lookup_join,
    sparse_lookup_join,
    nullify_keys_via_anti_join,
    nullify_unmatched_keys,
)
from tillhouse.operators.latest import get_latest_per_key

ORDER_FACT_COLUMNS = (
    "order_id",
    "order_date",
    "total_amount",
    "status",
    "customer_sk",
    "product_sk",
    "date_key",
    "revenue",
    "is_returned",
)

# Maps each return reason to its flag column.
REASON_FLAGS = {
    "DAMAGED": "is_damaged_return",
    "WRONG_SIZE": "is_wrong_size",
    "NOT_AS_DESCRIBED": "is_not_as_described",
    "CHANGED_MIND": "is_changed_mind",
}


def resolve_foreign_keys(
    df: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Set unmatched `customer_id` and `product_id` values to null."""
    return nullify_unmatched_keys(
        nullify_unmatched_keys(df, customers, "customer_id"), products, "product_id"
    )


def resolve_materialized_foreign_keys(
    df: DataFrame, materialized_df: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Like `resolve_foreign_keys`, for rows whose ids come from `materialized_df`. Only distinct ids are shuffled."""
    return nullify_keys_via_anti_join(
        nullify_keys_via_anti_join(df, customers, "customer_id", materialized_df),
        products,
        "product_id",
        materialized_df,
    )


def resolve_orders(
    orders: DataFrame, returns: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Resolve foreign keys and add `is_returned` and the latest return. Expects materialized orders and returns."""
    latest_returns = get_latest_returns(returns).withColumn("is_returned", lit(1))
    flagged_orders = sparse_lookup_join(
        orders, latest_returns, ["order_id"], returns
    ).fillna({"is_returned": 0})
    return resolve_materialized_foreign_keys(
        flagged_orders, orders, customers, products
    )


def _with_dimension_keys(
    resolved_df: DataFrame, calendar: DataFrame, date_col: str, *entities: str
) -> DataFrame:
    """Add `date_key` and an `<entity>_sk` surrogate key for each entity."""
    with_date_key = with_calendar(resolved_df, calendar, date_col, "date_key")
    return with_date_key.withColumns(
        {f"{entity}_sk": hash_key(f"{entity}_id") for entity in entities}
    )


def with_return_flag(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `is_returned` without duplicating orders that have multiple returns."""
    return _join_order_return(orders, returns.select("order_id").distinct())


def get_latest_returns(returns: DataFrame) -> DataFrame:
    """Get the latest return for each order. Null dates count as latest, and `return_id` breaks ties."""
    latest_returns = get_latest_per_key(
        returns, ["order_id"], ["return_date", "return_id"]
    )
    return latest_returns.select(
        "order_id", "return_date", "return_reason", "refund_amount"
    )


def with_latest_return(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `is_returned` and the most recent return."""
    return _join_order_return(orders, get_latest_returns(returns))


def _join_order_return(orders: DataFrame, return_lookup: DataFrame) -> DataFrame:
    return orders.join(
        return_lookup.withColumn("is_returned", lit(1)), "order_id", "left"
    ).fillna({"is_returned": 0})


def fact_orders(
    resolved_orders: DataFrame, calendar: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build one fact row per order from resolved orders that have `is_returned`, keeping any `extra_cols`."""
    keyed_orders = _with_dimension_keys(
        resolved_orders, calendar, "order_date", "customer", "product"
    )
    return keyed_orders.withColumn("revenue", col("total_amount")).select(
        *ORDER_FACT_COLUMNS, *extra_cols
    )


def fact_returns(
    returns: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build one fact row per staged return, with reason flags. The product is looked up from the return's order."""
    # Distinct ids have no key skew, so this plain join can reuse the staged orders' existing partitioning.
    returned_orders = orders.join(
        returns.select("order_id").distinct(), "order_id"
    ).select("order_id", "product_id")
    return _build_return_fact(
        resolve_foreign_keys(
            lookup_join(returns, returned_orders, ["order_id"]), customers, products
        ),
        calendar,
    )


def build_fact_returns_from_resolved(
    returns: DataFrame,
    resolved_orders: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Build `fact_returns` from materialized returns and the output of `resolve_orders` for those returns."""
    returned_orders = resolved_orders.filter("is_returned = 1").select(
        "order_id", "product_id"
    )
    with_product = lookup_join(returns, returned_orders, ["order_id"])
    return _build_return_fact(
        nullify_keys_via_anti_join(with_product, customers, "customer_id", returns),
        calendar,
    )


def _build_return_fact(resolved_returns: DataFrame, calendar: DataFrame) -> DataFrame:
    return _with_dimension_keys(
        resolved_returns, calendar, "return_date", "customer", "product"
    ).select(
        "return_id",
        "order_id",
        "return_date",
        "return_reason",
        "refund_amount",
        "customer_sk",
        "product_sk",
        "date_key",
        *(
            flag(col("return_reason") == reason).alias(name)
            for reason, name in REASON_FLAGS.items()
        ),
    )


def fact_inventory(
    stock_counts: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one fact row per stock count, with stock flags."""
    flags = stock_flags(col("stock_level"))
    keyed_counts = _with_dimension_keys(
        nullify_unmatched_keys(stock_counts, products, "product_id"),
        calendar,
        "snapshot_date",
        "product",
    )
    return keyed_counts.withColumns(flags).select(
        "snapshot_id",
        "snapshot_date",
        "warehouse_location",
        "stock_level",
        *flags,
        "product_sk",
        "date_key",
    )


def get_latest_stock_counts(stock_counts: DataFrame, product_key: str) -> DataFrame:
    """Return the latest stock count for each product, from staged counts or the inventory fact table.

    Null dates count as latest, and `snapshot_id` breaks ties.
    """
    return get_latest_per_key(
        stock_counts.filter(isnotnull(product_key)),
        [product_key],
        ["snapshot_date", "snapshot_id"],
    )


def latest_stock(stock_counts: DataFrame, product_key: str) -> DataFrame:
    """Return each product's stock level and stock flags, based on `get_latest_stock_counts`."""
    latest_counts = get_latest_stock_counts(stock_counts, product_key)
    return latest_counts.withColumns(stock_flags(col("stock_level"))).selectExpr(
        product_key,
        "snapshot_id",
        "snapshot_date",
        "stock_level AS latest_stock_level",
        "warehouse_location AS primary_warehouse",
        "is_out_of_stock",
        "is_low_stock",
    )
