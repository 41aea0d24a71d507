"""Order fulfilment times between status transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.vocabulary import ORDER_STATUSES


def compute_order_milestones(order_versions: DataFrame) -> DataFrame:
    """Return the earliest ingestion time of each status per order, and the whole hours to ship and to deliver.

    Staging keeps only the latest status, so only this report exposes the earlier ones. Durations are
    negative when statuses arrived out of order.
    """
    first_seen_exprs = (
        F.min(when(col("status") == status, col("ingested_at"))).alias(
            f"{status.lower()}_at"
        )
        for status in ORDER_STATUSES
    )
    return (
        order_versions.groupBy("order_id")
        .agg(*first_seen_exprs)
        .selectExpr(
            "*",
            "timestampdiff(HOUR, pending_at, shipped_at) AS hours_to_ship",
            "timestampdiff(HOUR, shipped_at, delivered_at) AS hours_to_deliver",
        )
    )
