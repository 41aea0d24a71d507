"""Revenue reports by product, category and month. Orders are included regardless of status."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.labels import performance_tier
from tillhouse.functions.load_times import load_time
from tillhouse.functions.measures import as_money, as_money_or_zero, percent
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import compute_ranks
from tillhouse.operators.scratch import materialize


def build_product_leaderboard(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products, including unsold ones, by revenue within their category, with their share of its total."""
    sales = orders.groupBy("product_id").agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
    )
    product_totals = materialize(
        products.join(sales, "product_id", "left").select(
            "product_id",
            "product_name",
            "category",
            zeroifnull("order_count").alias("order_count"),
            as_money_or_zero(col("revenue")).alias("revenue"),
        )
    )
    ranks = compute_ranks(
        product_totals, "revenue", "rank_in_category", within=["category"]
    )
    category_totals = product_totals.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    ranked = lookup_join(
        product_totals, ranks, ["category", "revenue"], match_nulls=True
    )
    return lookup_join(ranked, category_totals, ["category"], match_nulls=True).select(
        *ranked.columns,
        percent(col("revenue"), col("category_revenue")).alias("revenue_share_pct"),
        performance_tier(col("rank_in_category")).alias("performance_tier"),
    )


def net_revenue(
    orders: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute revenue net of refunds per category and order month. Orders with multiple returns are counted once."""
    refunds = returns.groupBy("order_id").agg(
        lit(1).alias("returned"), F.sum("refund_amount").alias("refund")
    )
    categories = products.select("product_id", "category")
    enriched = lookup_join(
        orders.join(refunds, "order_id", "left"), categories, ["product_id"]
    )
    totals = enriched.groupBy(
        "category", trunc("order_date", "month").alias("order_month")
    ).agg(
        count("*").alias("order_count"),
        count("returned").alias("returned_orders"),
        as_money_or_zero(F.sum("total_amount")).alias("gross_revenue"),
        as_money_or_zero(F.sum("refund")).alias("refunds"),
    )
    return totals.withColumn("net_revenue", as_money(expr("gross_revenue - refunds")))


def compute_restatement(order_versions: DataFrame, earlier_load: date) -> DataFrame:
    """Compare monthly order counts and revenue as of `earlier_load` with their current values.

    A single aggregation finds both versions of every order, so the documents are parsed and shuffled only once.
    """
    ingested_at = col("ingested_at")
    earlier_ingested_at = when(ingested_at <= load_time(earlier_load), ingested_at)

    def get_version(label: str, timestamp: Column) -> Column:
        month = max_by(trunc("order_date", "month"), timestamp)
        amount = max_by("total_amount", timestamp)
        return struct(
            lit(label).alias("side"), month.alias("order_month"), amount.alias("amount")
        )

    snapshots = (
        order_versions.groupBy("order_id")
        .agg(
            (count(earlier_ingested_at) == 0).alias("is_new"),
            array(
                get_version("then", earlier_ingested_at),
                get_version("now", ingested_at),
            ).alias("sides"),
        )
        .select("is_new", inline("sides"))
        .filter("side = 'now' OR NOT is_new")
    )
    monthly_totals = snapshots.groupBy("order_month").agg(
        expr("count_if(side = 'then') AS orders_then"),
        expr("count_if(side = 'now') AS orders_now"),
        count_if("is_new").alias("new_orders"),
        as_money_or_zero(expr("sum(amount) FILTER (WHERE side = 'then')")).alias(
            "revenue_then"
        ),
        as_money_or_zero(expr("sum(amount) FILTER (WHERE side = 'now')")).alias(
            "revenue_now"
        ),
    )
    return monthly_totals.withColumn(
        "revenue_change", as_money(expr("revenue_now - revenue_then"))
    )


def build_sales_calendar(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add daily orders, returned orders and revenue to the date dimension, zero-filling days without orders."""
    daily_totals = orders.groupBy(col("order_date").alias("date_key")).agg(
        count("*").alias("order_count"),
        F.sum("is_returned").alias("returned_orders"),
        F.sum("total_amount").alias("revenue"),
    )
    sales_calendar = calendar.join(daily_totals, "date_key", "left").fillna(
        0, ["order_count", "returned_orders"]
    )
    return sales_calendar.withColumn("revenue", as_money_or_zero(col("revenue")))
