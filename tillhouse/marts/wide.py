"""Denormalize the star schema to one row per order, with or without analytic measures.

All joins use natural keys rather than hash keys, which are four times as wide.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_element_at

from tillhouse.functions.labels import value_tier
from tillhouse.marts import customers, products
from tillhouse.marts.dimensions import with_calendar
from tillhouse.marts.facts import latest_stock
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import (
    lookup_join,
    broadcast_lookup_join,
    nullify_unmatched_keys,
)
from tillhouse.operators.scratch import materialize

# Output columns, in published schema order.
DETAIL_COLUMNS = """
    order_id customer_id product_id order_date status total_amount unit_price
    is_returned return_date return_reason refund_amount
    first_name last_name email city state country
    product_name brand category product_rating
    order_year order_month order_month_name order_quarter order_day_name is_weekend_order
    latest_stock_level primary_warehouse is_out_of_stock is_low_stock
""".split()
MEASURE_COLUMNS = """
    customer_lifetime_value customer_total_orders customer_avg_order_value customer_order_sequence
    days_since_last_order next_order_date customer_first_order_date customer_last_order_date
    customer_revenue_rank customer_running_revenue customer_running_return_count customer_recency_days
    customer_frequency_quartile customer_monetary_quartile
    product_revenue_rank product_rank_in_category product_category_revenue_share_pct
    product_30d_rolling_revenue product_return_rate_pct
    category_monthly_revenue category_prev_month_revenue category_mom_revenue_growth_pct
    customer_segment order_value_tier product_performance_tier
""".split()

# Product details are shuffled once per period of this many days. Undated orders use a sentinel day number.
_PERIOD_DAYS = 512
_DAY_NUMBER = f"coalesce(unix_date(order_date), {2**31 - 1})"
_PERIOD = f"{_DAY_NUMBER} DIV {_PERIOD_DAYS} AS _period"


class EnrichmentContext(NamedTuple):
    """Inputs for order enrichment: the three dimensions and the staged stock counts."""

    customers: DataFrame
    products: DataFrame
    calendar: DataFrame
    stock_counts: DataFrame

    def customer_details(self) -> DataFrame:
        return self.customers.select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "city",
            "state",
            "country",
        )

    def product_details(self) -> DataFrame:
        attributes_df = self.products.selectExpr(
            "product_id",
            "product_name",
            "brand",
            "category",
            "price AS unit_price",
            "rating AS product_rating",
        )
        stock_df = latest_stock(self.stock_counts, "product_id").drop(
            "snapshot_id", "snapshot_date"
        )
        return attributes_df.join(stock_df, "product_id", "left")


def _with_date_attributes(df: DataFrame, context: EnrichmentContext) -> DataFrame:
    date_exprs = (
        f"{part} AS order_{part}"
        for part in ("year", "month", "month_name", "quarter", "day_name")
    )
    return with_calendar(
        df,
        context.calendar,
        "order_date",
        *date_exprs,
        "is_weekend AS is_weekend_order",
    )


def _with_value_tier(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_value_tier", value_tier(col("total_amount")))


def orders_enriched(orders: DataFrame, context: EnrichmentContext) -> DataFrame:
    """Add customer, product, date, stock and value tier columns to orders already joined to their latest return."""
    for details_df in (context.product_details(), context.customer_details()):
        join_key, *attribute_cols = details_df.columns
        orders = nullify_unmatched_keys(orders, details_df, join_key, attribute_cols)
    return _with_value_tier(_with_date_attributes(orders, context)).select(
        *DETAIL_COLUMNS, "order_value_tier"
    )


def _build_customer_metrics(
    orders: DataFrame, context: EnrichmentContext
) -> tuple[DataFrame, dict[str, Column]]:
    lifetime_metrics = customers.compute_lifetime_metrics(orders)
    ranked_df = customers.with_revenue_rank(lifetime_metrics).drop("order_rows")
    customer_metrics, segment_columns = run_concurrently(
        orders.sparkSession,
        lambda: materialize(
            ranked_df.join(context.customer_details(), "customer_id", "left")
        ),
        lambda: customers.order_segment_columns(orders, lifetime_metrics),
    )
    return customer_metrics, segment_columns


def _build_product_metrics(orders: DataFrame, context: EnrichmentContext) -> DataFrame:
    sales_df = products.compute_product_totals(orders, *products.return_measures())
    totals_df = materialize(
        sales_df.join(context.product_details(), "product_id", "left")
    )
    ranked_df = products.with_revenue_rank(
        products.with_category_ranking(totals_df), totals_df
    )
    return materialize(
        ranked_df.drop("order_count", "returned_orders", "product_total_revenue")
    )


def _with_product_metrics(
    df: DataFrame, orders: DataFrame, product_metrics: DataFrame
) -> DataFrame:
    """Add product metrics and rolling revenue computed from the materialized `orders`, shuffling `df` once."""
    revenue_col = "product_30d_rolling_revenue"
    revenue_by_day = expr(
        f"map_from_entries(collect_list(({_DAY_NUMBER}, {revenue_col}))) AS {revenue_col}"
    )
    periods_df = (
        products.compute_rolling_revenue(orders)
        .groupBy("product_id", expr(_PERIOD))
        .agg(revenue_by_day)
    )
    periods_df = lookup_join(
        periods_df, product_metrics, ["product_id"], match_nulls=True
    )
    df = lookup_join(
        df.selectExpr("*", _PERIOD),
        periods_df,
        ["product_id", "_period"],
        match_nulls=True,
    )
    return df.withColumn(
        revenue_col, try_element_at(revenue_col, expr(_DAY_NUMBER))
    ).drop("_period")


def wide_orders(orders: DataFrame, context: EnrichmentContext) -> DataFrame:
    """Return enriched orders with lifetime measures, running totals, ranks, trends and segments.

    `orders` must be materialized, with foreign keys resolved and the latest return joined. Each measure is
    computed from it at its own grain (customer, product, product-day, category-month). Orders are shuffled
    for the product join first and the customer join second, keeping the wider customer columns out of both
    order shuffles. A third shuffle is needed only if the category-month table cannot be broadcast.
    """
    (customer_metrics, segment_columns), product_metrics, category_growth = (
        run_concurrently(
            orders.sparkSession,
            lambda: _build_customer_metrics(orders, context),
            lambda: _build_product_metrics(orders, context),
            lambda: materialize(
                products.compute_category_month_growth(
                    orders, context.products, context.calendar
                )
            ),
        )
    )
    enriched_df = customers.with_order_history(
        orders,
        per_customer=customer_metrics,
        widen=lambda df: _with_product_metrics(df, orders, product_metrics),
    )
    enriched_df = broadcast_lookup_join(
        _with_date_attributes(enriched_df, context),
        category_growth,
        products.CATEGORY_MONTH,
    )
    return (
        _with_value_tier(enriched_df)
        .withColumns(segment_columns)
        .select(*DETAIL_COLUMNS, *MEASURE_COLUMNS)
    )
