"""Reports on returned orders and return reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, zeroifnull

from tillhouse.functions.measures import flag, as_money
from tillhouse.marts.dimensions import with_calendar
from tillhouse.marts.facts import REASON_FLAGS
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize


def join_orders_to_returns(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Return one row per order-return pair, plus one per order without returns. `returns` is scanned twice.

    A left join from orders would send all returns of an order to one task, and Spark cannot split skewed
    partitions on that side of an outer join. Returns are therefore inner-joined to orders instead.
    """
    return_counts = returns.groupBy("order_id").agg(F.count("*").alias("return_count"))
    order_details = orders.select("order_id", "order_date", "status", "total_amount")
    orders_with_counts = materialize(
        order_details.join(return_counts, "order_id", "left")
    )
    matched = lookup_join(
        returns,
        orders_with_counts.filter("return_count IS NOT NULL"),
        ["order_id"],
        how="inner",
    )
    return union_all(
        [matched, orders_with_counts.filter("return_count IS NULL")]
    ).select(
        "order_id",
        "return_id",
        "order_date",
        "status",
        "total_amount",
        "return_date",
        "return_reason",
        "refund_amount",
        flag(isnotnull("return_count")).alias("is_returned"),
        zeroifnull("return_count").alias("return_count"),
    )


def summarise_return_reasons(
    returns: DataFrame, orders: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count returns by reason and sum refunds per product category and return quarter."""
    with_quarter = with_calendar(
        returns,
        calendar,
        "return_date",
        "year AS return_year",
        "quarter AS return_quarter",
    )
    with_product = lookup_join(
        with_quarter, orders.select("order_id", "product_id"), ["order_id"]
    )
    with_category = lookup_join(
        with_product, products.select("product_id", "category"), ["product_id"]
    )
    reason_counts = {
        reason.lower(): count_if(col("return_reason") == reason)
        for reason in REASON_FLAGS
    }
    return with_category.groupBy("category", "return_year", "return_quarter").agg(
        F.count("*").alias("return_count"),
        *(count.alias(name) for name, count in reason_counts.items()),
        (F.count("*") - sum(reason_counts.values())).alias("other_reason"),
        as_money(F.sum("refund_amount")).alias("refund_total"),
    )
