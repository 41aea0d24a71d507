"""Product and category metrics computed from orders.

`orders` has one row per order, regardless of status, with a null `product_id` for unknown products.
Those orders form a single group, which has no total revenue, since it does not represent a single product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lag, unix_date, when

from tillhouse.functions.labels import performance_tier
from tillhouse.functions.measures import as_money, percent
from tillhouse.marts.dimensions import with_calendar
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import compute_dense_ranks, compute_ranks

CATEGORY_MONTH = ("category", "order_year", "order_month")
PRODUCT_DAY = ("product_id", "order_date")


def compute_product_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate orders by product into `order_count`, `product_total_revenue` and any `extra_aggs`."""
    return orders.groupBy("product_id").agg(
        count("*").alias("order_count"),
        when(isnotnull("product_id"), as_money(F.sum("total_amount"))).alias(
            "product_total_revenue"
        ),
        *extra_aggs,
    )


def return_measures() -> list[Column]:
    """Build the returned order count and return rate aggregates for `compute_product_totals`, using `is_returned`."""
    returned_count = F.sum("is_returned")
    return_rate = percent(returned_count, count("*")).cast("decimal(5,2)")
    return [
        returned_count.alias("returned_orders"),
        return_rate.alias("product_return_rate_pct"),
    ]


def with_revenue_rank(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add `product_revenue_rank`, a dense rank by revenue over the materialized `totals`, with nulls first."""
    ranks = compute_dense_ranks(totals, "product_total_revenue", "product_revenue_rank")
    return lookup_join(df, ranks, ["product_total_revenue"], match_nulls=True)


def with_category_ranking(totals: DataFrame) -> DataFrame:
    """Add within-category rank, revenue share and tier to materialized totals that have a `category`.

    Rank and share are weighted by order count, as the wide table defines them: a product ranks after every
    order row of a higher-ranked product, and its revenue counts once per order in the share's denominator.
    The leaderboard report compares products without this weighting.
    """
    revenue_col = "product_total_revenue"
    rank_col = "product_rank_in_category"
    ranks = compute_ranks(
        totals, revenue_col, rank_col, within=["category"], weight="order_count"
    )
    category_totals = totals.groupBy("category").agg(
        F.sum(col(revenue_col) * col("order_count")).alias("weighted_revenue")
    )
    ranked = lookup_join(totals, ranks, ["category", revenue_col], match_nulls=True)
    return lookup_join(ranked, category_totals, ["category"], match_nulls=True).select(
        *ranked.columns,
        percent(col(revenue_col), col("weighted_revenue")).alias(
            "product_category_revenue_share_pct"
        ),
        performance_tier(col(rank_col)).alias("product_performance_tier"),
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue per product and `order_date` over that day and the preceding 30 days.

    Orders with a null date are summed as a separate group. The window runs over daily totals, so even
    a best-selling product contributes only one row per day.
    """
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-30, 0)
    )
    daily_revenue = orders.groupBy(*PRODUCT_DAY).agg(
        F.sum("total_amount").alias("revenue")
    )
    return daily_revenue.select(
        *PRODUCT_DAY,
        as_money(F.sum("revenue").over(rolling_window)).alias(
            "product_30d_rolling_revenue"
        ),
    )


def compute_category_month_growth(
    orders: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    *,
    across_gaps: bool = True
) -> DataFrame:
    """Compute revenue per category and month in `calendar`, and its growth over the previous month with orders.

    If `across_gaps` is false, each month is compared only with the immediately preceding calendar month.
    """
    categories = products.select("product_id", "category").filter(
        "category IS NOT NULL"
    )
    product_monthly = (
        with_calendar(
            orders,
            calendar,
            "order_date",
            "year AS order_year",
            "month AS order_month",
            how="inner",
        )
        .groupBy("product_id", "order_year", "order_month")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    category_monthly = (
        lookup_join(product_monthly, categories, ["product_id"], how="inner")
        .groupBy(*CATEGORY_MONTH)
        .agg(as_money(F.sum("revenue")).alias("category_monthly_revenue"))
    )
    month_index = expr("12 * order_year + order_month")
    revenue = col("category_monthly_revenue")
    month_window = Window.partitionBy("category").orderBy(month_index)
    lagged_revenue = (
        lag(revenue).over(month_window)
        if across_gaps
        else F.max(revenue).over(month_window.rangeBetween(-1, -1))
    )
    with_prev_revenue = category_monthly.withColumn(
        "category_prev_month_revenue", lagged_revenue
    )
    prev_revenue = col("category_prev_month_revenue")
    return with_prev_revenue.withColumn(
        "category_mom_revenue_growth_pct", percent(revenue - prev_revenue, prev_revenue)
    )
