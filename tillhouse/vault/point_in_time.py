"""Point-in-time joins of orders to customer and product details as of 00:00 on the order date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.hashing import hash_key
from tillhouse.functions.measures import as_money
from tillhouse.operators.history import as_of_join
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_per_key


def _join_as_of_order_time(
    orders: DataFrame, versions: DataFrame, join_key: str, start_column: str
) -> DataFrame:
    order_time = col("order_date").cast("timestamp_ntz")
    return as_of_join(
        orders,
        versions,
        join_key,
        event_id="order_id",
        at=order_time,
        start=start_column,
    )


def get_contact_at_order_time(
    orders: DataFrame, customer_snapshot: DataFrame
) -> DataFrame:
    """Return each order with the customer's contact details at order time, and whether they have since changed."""
    return _join_as_of_order_time(
        orders.select("order_id", "customer_id", "order_date"),
        customer_snapshot.select(
            "customer_id",
            "email",
            "phone",
            "shipping_address",
            "valid_from",
            "valid_to",
        ),
        "customer_id",
        "valid_from",
    ).selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "version.email",
        "version.phone",
        "version.shipping_address AS customer_address",
        "version.valid_from",
        "CASE WHEN version IS NOT NULL THEN version.valid_to IS NOT NULL END AS changed_since",
    )


def get_price_at_order_time(
    orders: DataFrame, product_satellite: DataFrame
) -> DataFrame:
    """Return each order with the product's price and stock at order time, and its current price.

    The satellite is read twice, so it should be a stored table.
    """
    versions = product_satellite.select(
        "product_hk", "price", "stock_quantity", "load_date"
    )
    order_columns = ("order_id", "product_id", "order_date", "total_amount")
    keyed_orders = orders.select(
        *order_columns, hash_key("product_id").alias("product_hk")
    )
    current_prices = get_latest_per_key(
        versions, ["product_hk"], ["load_date"]
    ).selectExpr("product_hk", "price AS price_now")
    return lookup_join(
        _join_as_of_order_time(keyed_orders, versions, "product_hk", "load_date"),
        current_prices,
        ["product_hk"],
    ).select(
        *order_columns,
        col("version.price").alias("price_then"),
        col("version.stock_quantity").alias("stock_then"),
        "price_now",
        as_money(expr("price_now - version.price")).alias("price_change"),
    )
