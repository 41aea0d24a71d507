"""The ingestion job: land delivered documents in the append-only raw tables."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull

from tillhouse.functions.load_times import LOAD_ZONE, to_local_time
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import repartition_small_scan, union_all
from tillhouse.operators.screening import screen
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Feed,
    read_feed,
)
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Dependency order: each feed lands after the feeds it references.
LANDING_ORDER = ((PRODUCTS, CUSTOMERS), (ORDERS,), (RETURNS, INVENTORY))

ReadDelivery = Callable[[SparkSession, str, Feed], DataFrame]


def land_feed(
    warehouse: Warehouse,
    feed: Feed,
    delivery_df: DataFrame,
    run_id: str,
    *,
    zone: str = LOAD_ZONE,
    delivered_at: datetime | None = None,
) -> None:
    """Append a feed's rows without deduplicating. Rows that are not JSON objects are stored separately as rejects.

    A missing ingestion time is filled with `delivered_at` (default: now), converted to the load time zone `zone`.
    """
    arrival_time = to_local_time(delivered_at or datetime.now(UTC), zone)
    timestamped_df = delivery_df.withColumn(
        "ingested_at", coalesce("ingested_at", arrival_time)
    )
    validated_df = (
        screen(timestamped_df)
        .withColumn("rejected", isnull("document"))
        .drop("document")
    )
    warehouse.raw_table(feed).append(validated_df, run_id)


def build_landing_report(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Count landed rows, rejected rows and distinct landed ids per feed and ingestion date, for one or all runs."""
    raw_df = union_all(
        warehouse.raw_table(feed)
        .side(rejected=rejected, run_id=run_id)
        .selectExpr(
            f"'{feed.table}' AS table_name",
            "date(ingested_at) AS ingest_date",
            f"string({feed.key.name}) AS id",
            f"{rejected} AS rejected",
        )
        for feed in FEEDS
        for rejected in (False, True)
    )
    return raw_df.groupBy("table_name", "ingest_date").agg(
        expr("count_if(NOT rejected) AS landed_rows"),
        expr("count_if(rejected) AS rejected_rows"),
        expr("count(DISTINCT if(rejected, NULL, id)) AS landed_ids"),
    )


def run_ingestion(
    warehouse: Warehouse,
    delivery_dir: str,
    run_id: str,
    *,
    read: ReadDelivery = read_feed,
    zone: str = LOAD_ZONE,
    delivered_at: datetime | None = None,
    retries: int = 2,
    retry_delay: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Ingest the five feeds from `delivery_dir` and return the landing report.

    A failed feed is retried; once its retries are exhausted, downstream feeds are not landed. Rerunning with
    the same `run_id` skips the feeds that have already completed.
    """

    def land_with_retries(feed: Feed) -> None:
        for retries_left in range(retries, -1, -1):
            try:
                if not warehouse.raw_table(feed).has_run(run_id):
                    delivery_df = repartition_small_scan(
                        read(warehouse.spark, delivery_dir, feed)
                    )
                    land_feed(
                        warehouse,
                        feed,
                        delivery_df,
                        run_id,
                        zone=zone,
                        delivered_at=delivered_at,
                    )
                return
            except (PySparkException, Py4JJavaError, OSError) as error:
                if not retries_left:
                    raise
                log.warning(
                    "Landing %s failed and is retried in %s: %s",
                    feed.table,
                    retry_delay,
                    error,
                )
                time.sleep(retry_delay.total_seconds())

    for feeds in LANDING_ORDER:
        map_concurrently(warehouse.spark, feeds, land_with_retries)
    return build_landing_report(warehouse, run_id)
