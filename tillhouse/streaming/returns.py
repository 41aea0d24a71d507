"""Join the return stream to the order stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr, isnull, lit, struct

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import ORDERS, RETURNS
from tillhouse.staging.models import versions
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.state import (
    filter_changed,
    aggregate_with_previous,
    get_version_changes,
)

_ORDER_COLUMNS = ("customer_id", "product_id", "order_date", "total_amount")
_RETURN_COLUMNS = ("return_date", "return_reason", "refund_amount")


class ReturnedOrders(StreamJob):
    """Maintains the latest version of each return, joined to the latest version of its order.

    A stream-stream join cannot retract a match when either side is corrected. Instead, a return updates
    its order's state, which emits that order in the batch. An order's returns are looked up, in a table sorted
    by order, only when the order changes after a return has referenced it.
    """

    name = "returned_orders"
    feeds = (ORDERS, RETURNS)
    keys = ("return_id",)

    def changes(self, raw_orders: DataFrame, raw_returns: DataFrame) -> DataFrame:
        """Emit one row per changed return (`moved_from` is its former order) and per referenced order in the batch."""
        version = struct("ingested_at", struct(*_ORDER_COLUMNS).alias("details")).alias(
            "version"
        )
        order_versions = versions(raw_orders, ORDERS.only(_ORDER_COLUMNS)).select(
            "order_id", version
        )
        referenced_ids = (
            versions(raw_returns, RETURNS.only(["order_id"]))
            .select("order_id")
            .dropna()
        )
        order_state = expr(
            "struct(max(version) AS version, bool_or(version IS NULL) AS is_named)"
        )
        orders = aggregate_with_previous(
            union_all([order_versions, referenced_ids]), "order_id", order_state
        ).filter("after.is_named")
        returns = filter_changed(
            get_version_changes(raw_returns, RETURNS, "order_id", *_RETURN_COLUMNS)
        )
        return union_all(
            [
                returns.selectExpr(
                    "return_id",
                    "after.*",
                    "nullif(before.order_id, after.order_id) AS moved_from",
                ),
                orders.selectExpr(
                    "order_id",
                    "after.version.details",
                    "before.is_named AND before.version.details IS DISTINCT FROM after.version.details AS is_corrected",
                ),
            ]
        )

    def store(self, run_id: str, changes: DataFrame) -> None:
        orders = changes.filter("return_id IS NULL")
        returns = changes.filter("return_id IS NOT NULL")
        incoming_returns = returns.select("order_id", "return_id", *_RETURN_COLUMNS)
        upserts = incoming_returns.filter("order_id IS NOT NULL").withColumn(
            "_deleted", lit(False)
        )
        tombstones = returns.selectExpr(
            "moved_from AS order_id", "return_id", "true AS _deleted"
        ).dropna()
        returns_by_order = self.lookup_table("by_order", ["order_id", "return_id"])
        returns_by_order.upsert(union_all([upserts, tombstones]), run_id)

        affected_returns = returns_by_order.rows_with(
            materialize(orders.filter("is_corrected").select("order_id"))
        )
        joined = lookup_join(
            union_all([incoming_returns, affected_returns]).distinct(),
            orders.select("order_id", "details"),
            ["order_id"],
        )
        updates = joined.select(
            "return_id",
            "order_id",
            "details.*",
            *_RETURN_COLUMNS,
            datediff("return_date", "details.order_date").alias("days_to_return"),
            isnull("details").alias("_deleted"),
        )
        self.table.upsert(updates, run_id)
