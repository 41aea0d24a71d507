"""Build mart tables directly from the feeds, for analysis without a warehouse.

The results contain the same rows as the transform job's tables. Each reads only the feeds it needs, once.
"""

from pyspark.sql import DataFrame

from tillhouse.marts import dimensions, facts, wide
from tillhouse.marts.dimensions import dim_date
from tillhouse.marts.star import StarSchema
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import nullify_unmatched_keys
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Feed,
)
from tillhouse.staging.layer import Staging
from tillhouse.vault.models import SAT_CUSTOMER, SAT_PRODUCT


def dim_customer(staging: Staging) -> DataFrame:
    """Build the customer dimension from current satellite versions, without persisting history."""
    return dimensions.dim_customer(
        SAT_CUSTOMER.open_versions(staging.versions(CUSTOMERS))
    )


def dim_product(staging: Staging) -> DataFrame:
    """Build the product dimension from current satellite versions, without persisting history."""
    return dimensions.dim_product(SAT_PRODUCT.open_versions(staging.versions(PRODUCTS)))


def fact_orders(staging: Staging) -> DataFrame:
    """Build the order fact table. Only ids are needed from the customer and product feeds."""
    orders = facts.with_return_flag(staging.latest(ORDERS), staging.latest(RETURNS))
    resolved_orders = facts.resolve_foreign_keys(
        orders, staging.ids(CUSTOMERS), staging.ids(PRODUCTS)
    )
    return facts.fact_orders(resolved_orders, dim_date(staging.spark))


def fact_returns(staging: Staging) -> DataFrame:
    """Build the return fact table."""
    dimension_lookups = (
        staging.ids(CUSTOMERS),
        staging.ids(PRODUCTS),
        dim_date(staging.spark),
    )
    return facts.fact_returns(
        staging.working_copy(RETURNS), staging.latest(ORDERS), *dimension_lookups
    )


def fact_inventory(staging: Staging) -> DataFrame:
    """Build the inventory fact table."""
    return facts.fact_inventory(
        staging.latest(INVENTORY), staging.ids(PRODUCTS), dim_date(staging.spark)
    )


def orders_enriched(staging: Staging) -> DataFrame:
    """Denormalize the star schema in a single query plan, without intermediate tables."""
    orders = facts.with_latest_return(staging.latest(ORDERS), staging.latest(RETURNS))
    calendar = dim_date(staging.spark)
    stock_counts = staging.latest(INVENTORY)
    return wide.orders_enriched(
        orders,
        wide.EnrichmentContext(
            dim_customer(staging), dim_product(staging), calendar, stock_counts
        ),
    )


def build_star_schema(staging: Staging) -> StarSchema:
    """Build a star schema with materialized dimensions for reuse across several mart tables."""
    customers, products = run_concurrently(
        staging.spark,
        lambda: materialize(dim_customer(staging)),
        lambda: materialize(dim_product(staging)),
    )
    return StarSchema(staging, customers, products)


def wide_orders(staging: Staging) -> DataFrame:
    """Build the wide order table. This eagerly runs the Spark jobs that compute its measures."""
    return build_star_schema(staging).table("wide_orders")


def get_orders_by_entity(
    staging: Staging, entity: Feed, *, flag_returns: bool = False
) -> DataFrame:
    """Return order ids, dates and amounts with the customer or product id, which is null if unmatched."""
    key = entity.key.name
    orders = staging.latest(ORDERS).select(
        "order_id", key, "order_date", "total_amount"
    )
    if flag_returns:
        orders = facts.with_return_flag(orders, staging.latest(RETURNS))
    return nullify_unmatched_keys(orders, staging.ids(entity), key)
