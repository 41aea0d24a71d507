"""Mart queries over a warehouse or a directory of raw tables. Queries named after a mart table also persist it."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import customers, dimensions, direct, facts, products
from tillhouse.marts.dimensions import dim_date
from tillhouse.marts.incremental import merge_order_fact
from tillhouse.marts.wide import DETAIL_COLUMNS, MEASURE_COLUMNS
from tillhouse.operators.joins import lookup_join, nullify_unmatched_keys
from tillhouse.operators.scratch import materialize, scratch_scope
from tillhouse.periods import PREVIOUS_CLOSE
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import SAT_CUSTOMER, SAT_PRODUCT, Satellite


def _stored(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build: Callable[[Staging], DataFrame],
) -> DataFrame:
    """Overwrite a mart table in a temporary warehouse, release intermediate data, and read the table back."""
    table = Warehouse.temporary(spark).table("marts", table_name)
    with scratch_scope(spark):
        table.replace(build(Staging.open(spark, data_dir)))
    return table.read()


def _get_current_versions(staging: Staging, satellite: Satellite) -> DataFrame:
    vault = Vault(Warehouse.temporary(staging.spark))
    vault.load(staging, "all loads", models=[satellite.hub, satellite])
    return vault.open_versions(satellite)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the hub and each customer's current satellite version."""
    return _stored(
        spark,
        data_dir,
        "dim_customer",
        lambda staging: dimensions.dim_customer(
            _get_current_versions(staging, SAT_CUSTOMER)
        ),
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the hub and each product's current satellite version."""
    return _stored(
        spark,
        data_dir,
        "dim_product",
        lambda staging: dimensions.dim_product(
            _get_current_versions(staging, SAT_PRODUCT)
        ),
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with dimension keys and a return flag."""
    return _stored(spark, data_dir, "fact_orders", direct.fact_orders)


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the return fact table with dimension keys and reason flags."""
    return _stored(spark, data_dir, "fact_returns", direct.fact_returns)


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact table from each stock count's latest version, with dimension keys and stock flags."""
    return _stored(spark, data_dir, "fact_inventory", direct.fact_inventory)


def fact_orders_merge(
    spark: SparkSession, data_dir: str, *, first_build: date = PREVIOUS_CLOSE
) -> DataFrame:
    """Build the order fact table as of `first_build`, upsert later loads, and return each row with its merge action."""
    staging = Staging.open(spark, data_dir).parsed_once()
    warehouse = Warehouse.temporary(spark)
    merge_order_fact(
        warehouse, staging.between_loads(through=first_build), "first build"
    )
    return merge_order_fact(warehouse, staging, "merge", since=first_build)


def inventory_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock count for each product."""
    return facts.latest_stock(
        direct.fact_inventory(Staging.open(spark, data_dir)), "product_sk"
    )


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with customer, product and date attributes, its latest return and the latest stock count."""
    return direct.orders_enriched(Staging.open(spark, data_dir))


def wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide analytics table: one row per order with all detail and measure columns."""

    # Storing the columns in a different order forces a projection on read. That splits Spark's generated
    # code in two and makes reads four times as fast, even in a session without this library's settings.
    def build_with_measures_first(staging: Staging) -> DataFrame:
        return direct.wide_orders(staging).select(*MEASURE_COLUMNS, *DETAIL_COLUMNS)

    return _stored(spark, data_dir, "wide_orders", build_with_measures_first).select(
        *DETAIL_COLUMNS, *MEASURE_COLUMNS
    )


def customer_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value, order count, average order value, first/last order dates and recency."""
    orders = direct.get_orders_by_entity(Staging.open(spark, data_dir), CUSTOMERS)
    return customers.compute_lifetime_metrics(orders).drop("order_rows")


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's dense rank by lifetime value."""
    metrics = customer_lifetime_metrics(spark, data_dir)
    return customers.with_revenue_rank(
        metrics.select("customer_id", "customer_lifetime_value")
    )


def customer_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-customer sequence number, days since the previous order and next order date."""
    orders = materialize(
        direct.get_orders_by_entity(Staging.open(spark, data_dir), CUSTOMERS).drop(
            "total_amount"
        )
    )
    timeline = customers.with_order_history(orders, totals=False)
    return timeline.select(
        *orders.columns,
        "customer_order_sequence",
        "days_since_last_order",
        "next_order_date"
    )


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's running revenue and returned order count as of each order."""
    orders = materialize(
        direct.get_orders_by_entity(
            Staging.open(spark, data_dir), CUSTOMERS, flag_returns=True
        )
    )
    return customers.with_order_history(orders, timeline=False).drop(
        "total_amount", "is_returned"
    )


def order_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's exact frequency and monetary quartiles and its customer segment."""
    orders = materialize(
        direct.get_orders_by_entity(Staging.open(spark, data_dir), CUSTOMERS)
    )
    return customers.with_order_segments(orders).drop("order_date", "total_amount")


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense rank by revenue of each product that has orders."""
    orders = direct.get_orders_by_entity(Staging.open(spark, data_dir), PRODUCTS)
    totals = materialize(products.compute_product_totals(orders).drop("order_count"))
    return products.with_revenue_rank(totals, totals)


def product_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its product's revenue over the order date and the preceding 30 days."""
    orders = materialize(
        direct.get_orders_by_entity(Staging.open(spark, data_dir), PRODUCTS)
    )
    return lookup_join(
        orders.drop("total_amount"),
        products.compute_rolling_revenue(orders),
        products.PRODUCT_DAY,
        match_nulls=True,
    )


def product_category_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rank, revenue share and tier within its category, weighted by order count."""
    staging = Staging.open(spark, data_dir)
    categories = materialize(
        direct.dim_product(staging).select("product_id", "category")
    )
    totals = products.compute_product_totals(
        nullify_unmatched_keys(staging.latest(ORDERS), categories, "product_id")
    )
    totals_with_category = materialize(categories.join(totals, "product_id", "right"))
    return products.with_category_ranking(totals_with_category).drop("order_count")


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each product's orders that were returned."""
    orders = direct.get_orders_by_entity(
        Staging.open(spark, data_dir), PRODUCTS, flag_returns=True
    )
    return products.compute_product_totals(orders, *products.return_measures()).drop(
        "product_total_revenue"
    )


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category and its growth over the previous month with orders."""
    staging = Staging.open(spark, data_dir)
    return products.compute_category_month_growth(
        staging.latest(ORDERS), direct.dim_product(staging), dim_date(spark)
    )


def category_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category revenue and its growth over the prior calendar month (null if that had no orders)."""
    staging = Staging.open(spark, data_dir)
    orders = staging.latest(ORDERS)
    product_dim = direct.dim_product(staging)
    return products.compute_category_month_growth(
        orders, product_dim, dim_date(spark), across_gaps=False
    )
