"""Exact and approximate customer reports by cohort and by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from tillhouse.functions.labels import customer_segment
from tillhouse.functions.measures import as_money, as_money_or_zero, percent
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import compute_tiles_by_value

# Maps each RFM measure to its column in the lifetime metrics.
RFM_MEASURES = {
    "recency": "customer_recency_days",
    "frequency": "customer_total_orders",
    "monetary": "customer_lifetime_value",
}

# A sketch of 2 ** 14 buckets takes at most 16 KB and has a standard error of 0.8 percent.
_SKETCH_BITS = 14

# A single task merges all partial quantile summaries, and their size grows with this value.
_RANK_ACCURACY = 1_000


def assign_campaign_segments(metrics: DataFrame) -> DataFrame:
    """Assign an RFM segment to each known customer using customer-level quartiles. Ties share a quartile."""
    total_spent = as_money_or_zero(col("customer_lifetime_value"))
    scored = known_customers = metrics.filter("customer_id IS NOT NULL").withColumn(
        "spent", total_spent
    )
    for value_col, quartile_col in (
        ("customer_total_orders", "frequency_quartile"),
        ("spent", "monetary_quartile"),
    ):
        scored = lookup_join(
            scored,
            compute_tiles_by_value(known_customers, value_col, quartile_col, 4),
            [value_col],
        )
    rfm_cols = ("customer_recency_days", "frequency_quartile", "monetary_quartile")
    segment = customer_segment(*map(col, rfm_cols)).alias("customer_segment")
    return scored.select(
        "customer_id",
        "customer_total_orders",
        "customer_lifetime_value",
        *rfm_cols,
        segment,
    )


def compute_segment_mix(wide_orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, returns and revenue by country, customer segment and value tier."""
    return wide_orders.groupBy("country", "customer_segment", "order_value_tier").agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("is_returned").alias("returned_orders"),
        as_money(F.sum("total_amount")).alias("revenue"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention of known customers, grouped into cohorts by first order month.

    Orders are first aggregated to one row per customer and month, which bounds the partition size of both windows.
    """
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    months_since = expr(
        "12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"),
            as_money_or_zero(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_pct", percent(col("active_customers"), col("cohort_size"))
        )
    )


def estimate_quartile_boundaries(metrics: DataFrame) -> DataFrame:
    """Estimate the RFM quartile boundaries over known customers, with a rank error of at most 0.1 percent."""
    summaries = (
        struct(
            lit(measure).alias("measure"),
            count(column).alias("customer_count"),
            percentile_approx(
                col(column).cast("double"), [0.25, 0.5, 0.75], _RANK_ACCURACY
            ).alias("cuts"),
        )
        for measure, column in RFM_MEASURES.items()
    )
    return (
        metrics.filter("customer_id IS NOT NULL")
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .selectExpr("*", "posexplode(array(25, 50, 75)) AS (place, percentile)")
        .selectExpr(
            "measure", "percentile", "customer_count", "cuts[place] AS cut_point"
        )
    )


def estimate_distinct_buyers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category.

    Builds one HyperLogLog sketch per category and month. Cumulative counts use a running union of those sketches.
    """
    valid_orders = orders.filter("order_date IS NOT NULL AND customer_id IS NOT NULL")
    monthly_sketches = (
        lookup_join(
            valid_orders, products.select("product_id", "category"), ["product_id"]
        )
        .groupBy("category", trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    cumulative_window = Window.partitionBy("category").orderBy("order_month")
    return monthly_sketches.select(
        "category",
        "order_month",
        "order_count",
        hll_sketch_estimate("buyers").alias("month_buyers"),
        hll_sketch_estimate(hll_union_agg("buyers").over(cumulative_window)).alias(
            "buyers_to_date"
        ),
    )
