"""Streaming jobs on the order feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from tillhouse.functions.measures import flag, as_money_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.operators.screening import documents
from tillhouse.plans.ingest import land_feed
from tillhouse.sources.feeds import ORDERS
from tillhouse.sources.tables import Table
from tillhouse.staging.models import latest, versions
from tillhouse.streaming.job import LAYER, StreamJob, accumulate_totals
from tillhouse.streaming.state import (
    filter_changed,
    get_version_changes,
    with_batch_count,
)
from tillhouse.vault.models import HUB_ORDER
from tillhouse.vocabulary import ORDER_STATUSES, VALID_AMOUNT_RANGE


class OrderLanding(StreamJob):
    """Lands order documents in the raw table and maintains daily feed health metrics."""

    name = "order_feed_health"
    feeds = (ORDERS,)
    keys = ("ingest_date",)
    keeps_state = False

    def changes(self, orders: DataFrame) -> DataFrame:
        return orders

    def store(self, run_id: str, changes: DataFrame) -> None:
        land_feed(self.warehouse, ORDERS, changes, run_id, zone=self.zone)
        raw_table = self.warehouse.raw_table(ORDERS)
        landed = versions(
            raw_table.written_by(run_id), ORDERS.without_long_text()
        ).withColumn("landed", lit(True))
        rejected = raw_table.side(rejected=True, run_id=run_id).select(
            "ingested_at", lit(False).alias("landed")
        )

        ingest_date = col("ingested_at").cast("date")
        metric_conditions = {
            "landed_rows": col("landed"),
            "rejected_rows": ~col("landed"),
            "no_product": col("landed") & isnull("product_id"),
            "bad_status": ~col("status").isin(*ORDER_STATUSES),
            "bad_amount": ~col("total_amount").between(*VALID_AMOUNT_RANGE),
            "backdated_rows": col("order_date") < ingest_date,
            "fresh_rows": col("order_date") >= ingest_date,
        }
        metrics = union_all([landed, rejected]).select(
            ingest_date.alias("ingest_date"),
            *(
                flag(condition).cast("bigint").alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        self.table.upsert(accumulate_totals(self.table, metrics), run_id)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("is_fresh", col("fresh_rows") > 0)
            .drop("fresh_rows")
        )


class OrderStaging(StreamJob):
    """Maintains each order's latest version. Stateless, because the table itself keeps the latest row per key."""

    name = "stg_orders"
    feeds = (ORDERS,)
    keys = ("order_id",)
    newest_by = "ingested_at"
    keeps_state = False

    def changes(self, orders: DataFrame) -> DataFrame:
        return versions(orders, ORDERS)

    def store(self, run_id: str, changes: DataFrame) -> None:
        self.table.upsert(latest(changes, ORDERS), run_id)


class OrderHub(StreamJob):
    """Appends each order id once, dated by its earliest document in the first batch that contains it."""

    name = "hub_order"
    feeds = (ORDERS,)
    keys = ("order_bk",)

    @property
    def table(self) -> Table:
        return self.warehouse.table(LAYER, self.name)

    def changes(self, orders: DataFrame) -> DataFrame:
        first_seen = (
            documents(orders)
            .groupBy("order_id")
            .agg(F.min("ingested_at").alias("load_date"))
        )
        return HUB_ORDER.register(
            with_batch_count(first_seen, "order_id", "load_date").filter("turn = 1")
        )

    def store(self, run_id: str, changes: DataFrame) -> None:
        self.table.compact()
        self.table.append(changes, run_id)


class DailyRevenue(StreamJob):
    """Maintains order count and revenue per order date and status, retracting superseded versions."""

    name = "daily_revenue"
    feeds = (ORDERS,)
    keys = ("order_date", "status")

    def changes(self, orders: DataFrame) -> DataFrame:
        return (
            filter_changed(
                get_version_changes(orders, ORDERS, *self.keys, "total_amount")
            )
            .selectExpr("stack(2, 1, after, -1, before) AS (sign, version)")
            .filter("version IS NOT NULL")
            .select("sign", "version.*")
            .groupBy(*self.keys)
            .agg(
                F.sum("sign").alias("order_count"),
                as_money_or_zero(expr("sum(sign * total_amount)")).alias("revenue"),
            )
            .withColumn("_deleted", col("order_count") == 0)
        )
