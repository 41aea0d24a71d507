"""Report inputs, read from a warehouse's stored marts or, as a fallback, computed from the feeds.

Reading stored marts avoids parsing and deduplicating every document, and keeps report figures consistent with
what analysts see in those tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.labels import value_tier
from tillhouse.marts import direct, facts
from tillhouse.marts.customers import with_order_segments
from tillhouse.marts.star import MART_TABLES, ORDER_FACT_IDS
from tillhouse.operators.joins import nullify_unmatched_keys
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, RETURNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging

_ORDER_COLUMNS = ("order_id", "order_date", "status", "total_amount")


@dataclass(frozen=True)
class StoredInputs:
    """Report inputs read from the marts written by the last transform run."""

    warehouse: Warehouse

    def product_orders(self) -> DataFrame:
        """Return orders with `product_id`, the join key to `products`."""
        return self._mart("wide_orders").select(*_ORDER_COLUMNS, "product_id")

    def customer_orders(self) -> DataFrame:
        """Return orders with `customer_id`, which is null for unknown customers."""
        return self._mart("wide_orders").select(*_ORDER_COLUMNS, "customer_id")

    def flagged_orders(self) -> DataFrame:
        """Return orders with the `is_returned` flag."""
        return self._mart("fact_orders").drop(*ORDER_FACT_IDS)

    def segmented_orders(self) -> DataFrame:
        """Return orders with `is_returned`, the value tier, and the customer's id, country and segment."""
        return self._mart("wide_orders")

    def returns(self) -> DataFrame:
        return self._mart("fact_returns")

    def written_returns(self) -> DataFrame:
        """Return materialized returns, for reports that scan them more than once."""
        return self.returns()

    def products(self) -> DataFrame:
        return self._mart("dim_product")

    def stock_counts(self) -> DataFrame:
        return self._mart("fact_inventory")

    def latest_stock(self) -> DataFrame:
        """Return the latest inventory snapshot per `product_id`."""
        product_keys = self.products().selectExpr(
            "product_hk AS product_sk", "product_id"
        )
        return facts.latest_stock(self.stock_counts(), "product_sk").join(
            product_keys, "product_sk"
        )

    def _mart(self, name: str) -> DataFrame:
        return self.warehouse.table("marts", name).read()


@dataclass(frozen=True)
class FeedInputs:
    """Fallback for `StoredInputs` when the marts are missing. Each input reads only the feeds it needs."""

    staging: Staging

    def product_orders(self) -> DataFrame:
        return self.staging.latest(ORDERS)

    def customer_orders(self) -> DataFrame:
        return direct.get_orders_by_entity(self.staging, CUSTOMERS)

    def flagged_orders(self) -> DataFrame:
        orders = self.staging.latest(ORDERS).select(
            "order_id", "customer_id", "order_date", "total_amount"
        )
        return facts.with_return_flag(orders, self.returns())

    def segmented_orders(self) -> DataFrame:
        customers = direct.dim_customer(self.staging)
        enriched = materialize(
            nullify_unmatched_keys(
                self.flagged_orders(), customers, "customer_id", ["country"]
            )
        )
        return with_order_segments(enriched).withColumn(
            "order_value_tier", value_tier(col("total_amount"))
        )

    def returns(self) -> DataFrame:
        return self.staging.latest(RETURNS)

    def written_returns(self) -> DataFrame:
        return self.staging.working_copy(RETURNS)

    def products(self) -> DataFrame:
        return direct.dim_product(self.staging)

    def stock_counts(self) -> DataFrame:
        return direct.fact_inventory(self.staging)

    def latest_stock(self) -> DataFrame:
        return facts.latest_stock(self.staging.latest(INVENTORY), "product_id")


def get_report_inputs(spark: SparkSession, location: str) -> StoredInputs | FeedInputs:
    """Return the inputs for a warehouse or a folder of raw tables, falling back to the feeds if any mart is missing."""
    warehouse = Warehouse(spark, location)
    if all(warehouse.table("marts", name).exists() for name in MART_TABLES):
        return StoredInputs(warehouse)
    return FeedInputs(Staging.open(spark, location))
