"""Build the fact tables and wide table from the same dimensions, reusing shared intermediate results."""

from threading import Lock

from pyspark.sql import DataFrame

from tillhouse.marts import facts, wide
from tillhouse.marts.dimensions import dim_date
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.joins import lookup_join, sparse_lookup_join
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import INVENTORY, ORDERS, RETURNS
from tillhouse.staging.layer import Staging

DIMENSIONS = ("dim_customer", "dim_product", "dim_date")
FACTS = ("fact_orders", "fact_returns", "fact_inventory")
MART_TABLES = (*DIMENSIONS, *FACTS, "wide_orders")

# Natural keys stored as internal columns of the order fact. Recovering them from surrogate keys would cost two shuffles.
ORDER_FACT_IDS = ("customer_id", "product_id")


class StarSchema:
    """Builds mart tables from staging and the materialized customer and product dimensions."""

    def __init__(
        self, staging: Staging, customers: DataFrame, products: DataFrame
    ) -> None:
        self.staging = staging
        self.customers = customers
        self.products = products
        self.calendar = dim_date(staging.spark)
        self._orders: DataFrame | None = None
        self._orders_lock = Lock()

    def table(self, name: str) -> DataFrame:
        """Build the named table, which must be one of `MART_TABLES`."""
        read_staged = self.staging.latest
        dimensions = (self.customers, self.products, self.calendar)
        match name:
            case "fact_orders":
                return facts.fact_orders(self._resolved_orders(), self.calendar)
            case "fact_returns":
                returns = self.staging.working_copy(RETURNS)
                return facts.build_fact_returns_from_resolved(
                    returns, self._resolved_orders(), self.customers, self.calendar
                )
            case "fact_inventory":
                return facts.fact_inventory(
                    read_staged(INVENTORY), self.products, self.calendar
                )
            case "wide_orders":
                return wide.wide_orders(
                    self._resolved_orders(),
                    wide.EnrichmentContext(*dimensions, read_staged(INVENTORY)),
                )
            case _:
                return dict(zip(DIMENSIONS, dimensions))[name]

    def to_store(self, name: str, *, alone: bool = False) -> DataFrame:
        """Build a table with its internal columns. With `alone`, `fact_orders` skips the shared materialization."""
        if name != "fact_orders":
            return self.table(name)
        orders = self._resolve_orders() if alone else self._resolved_orders()
        return facts.fact_orders(orders, self.calendar, *ORDER_FACT_IDS)

    def wide_orders_over(
        self, orders: DataFrame, returns: DataFrame, stock_counts: DataFrame
    ) -> DataFrame:
        """Build the wide table from the three stored fact tables, which may lag behind staging."""

        def restore_natural_key(
            fact: DataFrame, entity: str, dimension: DataFrame
        ) -> DataFrame:
            key = f"{entity}_sk"
            return lookup_join(
                fact,
                dimension.selectExpr(f"{entity}_hk AS {key}", f"{entity}_id"),
                [key],
            ).drop(key)

        joined_df = sparse_lookup_join(
            orders.drop("date_key", "revenue"),
            facts.get_latest_returns(returns),
            ["order_id"],
            returns,
        )
        if set(ORDER_FACT_IDS) <= set(orders.columns):
            natural_key_df = joined_df.drop("customer_sk", "product_sk")
            resolved_df = facts.resolve_materialized_foreign_keys(
                natural_key_df, orders, self.customers, self.products
            )
        else:
            resolved_df = restore_natural_key(
                restore_natural_key(joined_df, "customer", self.customers),
                "product",
                self.products,
            )
        stock_df = restore_natural_key(
            facts.get_latest_stock_counts(stock_counts, "product_sk"),
            "product",
            self.products,
        )
        context = wide.EnrichmentContext(
            self.customers, self.products, self.calendar, stock_df
        )
        return wide.wide_orders(materialize(resolved_df, dense=True), context)

    def _resolved_orders(self) -> DataFrame:
        """Return staged orders with their latest return and unmatched foreign keys nulled, materialized once."""
        with self._orders_lock:
            if self._orders is None:
                self._orders = materialize(self._resolve_orders(), dense=True)
            return self._orders

    def _resolve_orders(self) -> DataFrame:
        orders, returns = map_concurrently(
            self.staging.spark, (ORDERS, RETURNS), self.staging.working_copy
        ).values()
        return facts.resolve_orders(
            orders.drop("ingested_at"), returns, self.customers, self.products
        )
