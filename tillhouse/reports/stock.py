"""Stock health and restocking reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, trunc, zeroifnull

from tillhouse.functions.measures import as_money_or_zero


def compute_warehouse_health(fact_inventory: DataFrame) -> DataFrame:
    """Count out-of-stock, low-stock and healthy snapshots and average the stock level per warehouse and month."""
    return fact_inventory.groupBy(
        "warehouse_location", trunc("snapshot_date", "month").alias("stock_month")
    ).agg(
        count("*").alias("snapshot_count"),
        count_distinct("product_sk").alias("product_count"),
        F.sum("is_out_of_stock").alias("out_of_stock"),
        F.sum("is_low_stock").alias("low_stock"),
        F.sum("is_healthy_stock").alias("healthy_stock"),
        avg("stock_level").alias("avg_stock_level"),
    )


def build_restocking_list(
    latest_stock: DataFrame, products: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """List products with low stock in their latest snapshot, with demand over `as_of` and the preceding 30 days."""
    demand = (
        orders.filter(col("order_date").between(as_of - timedelta(days=30), as_of))
        .groupBy("product_id")
        .agg(count("*").alias("orders_30d"), F.sum("total_amount").alias("revenue_30d"))
    )
    low_stock = latest_stock.filter("is_low_stock = 1").join(products, "product_id")
    return low_stock.join(demand, "product_id", "left").select(
        "product_id",
        "product_name",
        "category",
        "snapshot_date",
        "latest_stock_level",
        "primary_warehouse",
        zeroifnull("orders_30d").alias("orders_30d"),
        as_money_or_zero(col("revenue_30d")).alias("revenue_30d"),
    )
