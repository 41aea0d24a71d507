"""Customer metrics computed from orders.

`orders` has one row per order, regardless of status, with a null `customer_id` for unknown customers.
Those orders form a single group, which has order dates and an average order value but no lifetime value
or total order count, since it does not represent a single customer.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.labels import customer_segment
from tillhouse.functions.measures import exact_mean, as_money
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import compute_dense_ranks, build_ntile_columns
from tillhouse.operators.running import (
    Lead,
    WindowMeasure,
    Lag,
    RunningSum,
    with_running_measures,
)
from tillhouse.operators.scratch import materialize
from tillhouse.operators.slicing import nulls_last

CUSTOMER_KEY = ["customer_id"]


def compute_lifetime_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's lifetime value, order count, average order value, first and last order date, and recency.

    The aggregates are materialized. Recency is relative to the latest date across all orders. `order_rows`
    holds the order count for every group, including unknown customers.
    """
    is_known = isnotnull("customer_id")
    amount = col("total_amount")
    totals = materialize(
        orders.groupBy(CUSTOMER_KEY).agg(
            count("*").alias("order_rows"),
            when(is_known, as_money(F.sum(amount))).alias("customer_lifetime_value"),
            when(is_known, count("*")).alias("customer_total_orders"),
            exact_mean(amount).alias("customer_avg_order_value"),
            F.min("order_date").alias("customer_first_order_date"),
            F.max("order_date").alias("customer_last_order_date"),
        )
    )
    max_order_date = totals.select(F.max("customer_last_order_date")).scalar()
    return totals.withColumn(
        "customer_recency_days", datediff(max_order_date, "customer_last_order_date")
    )


def with_revenue_rank(metrics: DataFrame) -> DataFrame:
    """Add `customer_revenue_rank`, a dense rank by lifetime value with nulls first."""
    ranks = compute_dense_ranks(
        metrics, "customer_lifetime_value", "customer_revenue_rank"
    )
    return lookup_join(metrics, ranks, ["customer_lifetime_value"], match_nulls=True)


def with_order_history(
    orders: DataFrame,
    *,
    timeline: bool = True,
    totals: bool = True,
    per_customer: DataFrame | None = None,
    widen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add per-customer window measures to materialized orders, ordered by date (nulls last), then by id.

    `timeline` adds the order sequence number, days since the previous order and next order date. `totals` adds
    running revenue and return count, and requires `is_returned`. The columns of `per_customer`, which may include
    a row for unknown customers, are added in the same shuffle. For `widen`, see `with_running_measures`.
    """
    measures: dict[str, WindowMeasure] = {}
    derived_columns: dict[str, Column] = {}
    if timeline:
        measures.update(
            customer_order_sequence=RunningSum(lit(1)),
            previous_order_date=Lag("order_date"),
            next_order_date=Lead("order_date"),
        )
        derived_columns["days_since_last_order"] = datediff(
            "order_date", "previous_order_date"
        )
    if totals:
        measures.update(
            customer_running_revenue=RunningSum("total_amount"),
            customer_running_return_count=RunningSum("is_returned"),
        )
        derived_columns["customer_running_revenue"] = as_money(
            col("customer_running_revenue")
        )
    order_by = [*nulls_last("order_date"), "order_id"]
    if per_customer is None:
        history = with_running_measures(
            orders, CUSTOMER_KEY, order_by, widen=widen, **measures
        )
    else:
        partition_keys = {
            "_customer": zeroifnull("customer_id"),
            "_is_unknown": isnull("customer_id"),
        }
        keyed_orders, per_key = (
            df.withColumns(partition_keys).drop("customer_id")
            for df in (orders, per_customer)
        )
        history = with_running_measures(
            keyed_orders,
            list(partition_keys),
            order_by,
            per_key=per_key,
            widen=widen,
            **measures,
        )
        history = history.withColumn(
            "customer_id", expr("if(_is_unknown, NULL, _customer)")
        ).drop(*partition_keys)
    return history.withColumns(derived_columns).drop("previous_order_date")


def order_segment_columns(orders: DataFrame, metrics: DataFrame) -> dict[str, Column]:
    """Return the quartile and segment columns, keyed by name, for orders already joined to their `metrics`.

    Quartiles are computed over orders rather than customers, with ties broken by order id, so one
    customer's orders can span a quartile boundary. `orders` should be materialized.
    """
    scored_orders = lookup_join(
        orders.select("customer_id", "order_id"),
        metrics,
        CUSTOMER_KEY,
        match_nulls=True,
        how="inner",
    )
    score_cols = ["customer_total_orders", "customer_lifetime_value"]
    frequency, monetary = build_ntile_columns(
        scored_orders,
        score_cols,
        "order_id",
        4,
        counts=(metrics, "order_rows"),
        counted_by=CUSTOMER_KEY,
    )
    return {
        "customer_frequency_quartile": frequency,
        "customer_monetary_quartile": monetary,
        "customer_segment": customer_segment(
            col("customer_recency_days"), frequency, monetary
        ),
    }


def with_order_segments(orders: DataFrame) -> DataFrame:
    """Add the customer's order count, lifetime value, recency, quartiles and RFM segment to materialized orders."""
    metrics = compute_lifetime_metrics(orders)
    rfm_metrics = metrics.select(
        "customer_id",
        "customer_total_orders",
        "customer_lifetime_value",
        "customer_recency_days",
    )
    return lookup_join(orders, rfm_metrics, CUSTOMER_KEY, match_nulls=True).withColumns(
        order_segment_columns(orders, metrics)
    )
