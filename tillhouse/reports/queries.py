"""Report queries over a warehouse or a folder of raw tables.

Queries read the stored marts when available, unless they need data that the marts do not retain: earlier order
versions, or the ids of unknown customers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import direct
from tillhouse.marts.customers import compute_lifetime_metrics
from tillhouse.marts.dimensions import dim_date
from tillhouse.periods import PREVIOUS_CLOSE, REPORT_DATE
from tillhouse.reports import customers, fulfilment, returns, revenue, stock
from tillhouse.reports.inputs import get_report_inputs
from tillhouse.sources.feeds import ORDERS
from tillhouse.staging.layer import Staging


def category_product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue within each category, with revenue shares and performance tiers."""
    inputs = get_report_inputs(spark, data_dir)
    return revenue.build_product_leaderboard(inputs.product_orders(), inputs.products())


def category_month_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue net of refunds per category and order month."""
    inputs = get_report_inputs(spark, data_dir)
    return revenue.net_revenue(
        inputs.product_orders(), inputs.returns(), inputs.products()
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, *, earlier_load: date = PREVIOUS_CLOSE
) -> DataFrame:
    """Compute the change in monthly revenue from late-arriving and corrected orders since `earlier_load`."""
    return revenue.compute_restatement(
        Staging.open(spark, data_dir).versions(ORDERS), earlier_load
    )


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily orders, returned orders and revenue, including days without orders.

    Orders whose date is null or outside the date dimension are excluded.
    """
    return revenue.build_sales_calendar(
        get_report_inputs(spark, data_dir).flagged_orders(), dim_date(spark)
    )


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each order was first reported pending, shipped, delivered or cancelled, with durations in hours."""
    return fulfilment.compute_order_milestones(
        Staging.open(spark, data_dir).versions(ORDERS, ["status"])
    )


def orders_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its returns, keeping orders that have none."""
    inputs = get_report_inputs(spark, data_dir)
    return returns.join_orders_to_returns(
        inputs.product_orders(), inputs.written_returns()
    )


def return_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns by reason and sum refunds per category and quarter."""
    inputs = get_report_inputs(spark, data_dir)
    return returns.summarise_return_reasons(
        inputs.returns(), inputs.product_orders(), inputs.products(), dim_date(spark)
    )


def warehouse_stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-stock, low-stock and healthy inventory snapshots per warehouse and month."""
    return stock.compute_warehouse_health(
        get_report_inputs(spark, data_dir).stock_counts()
    )


def low_stock_demand(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """List low-stock products for restocking, with their recent order counts and revenue."""
    inputs = get_report_inputs(spark, data_dir)
    return stock.build_restocking_list(
        inputs.latest_stock(), inputs.products(), inputs.product_orders(), as_of
    )


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer an RFM segment for campaign targeting."""
    return customers.assign_campaign_segments(
        compute_lifetime_metrics(get_report_inputs(spark, data_dir).customer_orders())
    )


def segment_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, returns and revenue by country, customer segment and value tier."""
    return customers.compute_segment_mix(
        get_report_inputs(spark, data_dir).segmented_orders()
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        get_report_inputs(spark, data_dir).customer_orders()
    )


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartile boundaries of customer recency, frequency and monetary value."""
    return customers.estimate_quartile_boundaries(
        compute_lifetime_metrics(get_report_inputs(spark, data_dir).customer_orders())
    )


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category."""
    staging = Staging.open(spark, data_dir)
    return customers.estimate_distinct_buyers(
        staging.latest(ORDERS), direct.dim_product(staging)
    )
