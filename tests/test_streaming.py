"""Test that streaming output matches the batch result regardless of micro-batch boundaries and restarts."""

import time
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    md5,
    row_number,
    struct,
    to_date,
    zeroifnull,
)

from tests.builders import order_row, read_rows, values, write_feed
from tests.comparison import submit_checks
from tests.stops import stop_before_writing
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, RETURNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.orders import (
    DailyRevenue,
    OrderHub,
    OrderLanding,
    OrderStaging,
)
from tillhouse.streaming.returns import ReturnedOrders
from tillhouse.streaming.stock import WarehouseStock

NUM_BATCHES = 4
TIME_ORDERED_JOBS = (OrderHub, CustomerHistory)


def landed_orders(staging):
    ingest_date = to_date("ingested_at")
    return (
        staging.versions(ORDERS)
        .groupBy(ingest_date.alias("ingest_date"))
        .agg(
            count("*").alias("landed_rows"),
            count_if(col("order_date") < ingest_date).alias("backdated_rows"),
        )
    )


def first_seen_orders(staging):
    by_id = staging.versions(ORDERS).groupBy(col("order_id").alias("order_bk"))
    return by_id.agg(F.min("ingested_at").alias("load_date")).withColumn(
        "order_hk", md5("order_bk")
    )


def daily_revenue(staging):
    by_day = staging.latest(ORDERS).groupBy("order_date", "status")
    return by_day.agg(
        count("*").alias("order_count"),
        zeroifnull(F.sum("total_amount")).alias("revenue"),
    )


def returned_orders(staging):
    orders_df = staging.latest(ORDERS).drop("status", "ingested_at")
    return (
        staging.latest(RETURNS)
        .drop("customer_id", "ingested_at")
        .join(orders_df, "order_id")
    )


def customer_history(staging):
    window = Window.partitionBy("customer_id").orderBy("ingested_at")
    tracked_struct = struct(*CustomerHistory.tracked)
    return (
        staging.versions(CUSTOMERS)
        .withColumn(
            "repeats", tracked_struct.eqNullSafe(lag(tracked_struct).over(window))
        )
        .filter("customer_id IS NOT NULL AND NOT repeats")
        .select(
            "customer_id",
            *CustomerHistory.tracked,
            row_number().over(window).alias("version_no"),
            col("ingested_at").alias("valid_from"),
            lead("ingested_at").over(window).alias("valid_to"),
        )
    )


def warehouse_stock(staging):
    snapshots_df = staging.latest(INVENTORY).dropna(
        subset=[*WarehouseStock.keys, "snapshot_date"]
    )
    return get_latest_per_key(
        snapshots_df, WarehouseStock.keys, ["snapshot_date", "snapshot_id"]
    ).drop("ingested_at")


BATCH_EQUIVALENTS = {
    OrderLanding: landed_orders,
    OrderStaging: lambda staging: staging.view("stg_orders"),
    OrderHub: first_seen_orders,
    DailyRevenue: daily_revenue,
    ReturnedOrders: returned_orders,
    CustomerHistory: customer_history,
    WarehouseStock: warehouse_stock,
}


class StreamReplayer:
    """Replay raw tables to a streaming job in batches, in random order unless the job requires time order."""

    def __init__(self, spark, job_type, data_dir, folder):
        self.spark = spark
        self.job_type = job_type
        self.data_dir = data_dir
        self.folder = folder

    def deliver(self, *batch_indices):
        for feed in self.job_type.feeds:
            rows = read_rows(self.data_dir, feed)
            Random(1).shuffle(rows)
            if self.job_type in TIME_ORDERED_JOBS:
                rows.sort(key=lambda row: row[2])
            batch_size = len(rows) // NUM_BATCHES + 1
            for batch_index in batch_indices:
                batch_rows = rows[
                    batch_index * batch_size : (batch_index + 1) * batch_size
                ]
                write_feed(
                    self.folder / "inbox" / feed.table / f"{batch_index}.parquet",
                    feed,
                    batch_rows,
                )

    def catch_up(self, **options):
        job = self.job_type(Warehouse(self.spark, str(self.folder / "warehouse")))
        job.follow(str(self.folder / "inbox"), **options).awaitTermination()
        return job

    def assert_complete(self, job):
        expected_df = BATCH_EQUIVALENTS[self.job_type](
            Staging.over_folder(self.spark, self.data_dir)
        )
        assert values(job.read(), *expected_df.columns) == values(expected_df)


@pytest.fixture(scope="module")
def replayed_with_a_stop(request, spark, awkward_dir, tmp_path_factory):
    def check_recovery(job_type):
        replayer = StreamReplayer(
            spark, job_type, awkward_dir, tmp_path_factory.mktemp(job_type.name)
        )
        replayer.deliver(0)
        replayer.catch_up()
        replayer.deliver(1)
        with stop_before_writing(job_type.name), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            replayer.catch_up()
        for batch_index in range(2, NUM_BATCHES):
            replayer.deliver(batch_index)
            job = replayer.catch_up()
        replayer.assert_complete(job)

    return submit_checks(request, check_recovery)


@pytest.mark.parametrize("job_type", BATCH_EQUIVALENTS)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    request, replayed_with_a_stop, job_type
):
    replayed_with_a_stop[request.node.nodeid].result()


def test_written_but_uncommitted_batch_is_not_double_counted(
    spark, awkward_dir, tmp_path
):
    replayer = StreamReplayer(spark, OrderLanding, awkward_dir, tmp_path)
    replayer.deliver(*range(NUM_BATCHES))
    job = replayer.catch_up(files_per_batch=NUM_BATCHES // 2)
    for commit_file in (
        tmp_path / "warehouse" / "checkpoints" / job.name / "commits"
    ).glob("*1*"):
        commit_file.unlink()

    replayer.assert_complete(replayer.catch_up())
    raw_table = job.warehouse.raw_table(ORDERS)
    assert values(raw_table.read().union(raw_table.side(rejected=True))) == sorted(
        read_rows(awkward_dir, ORDERS)
    )


def test_replaying_already_written_batch_still_updates_state(
    spark, awkward_dir, tmp_path
):
    replayer = StreamReplayer(spark, DailyRevenue, awkward_dir, tmp_path)
    replayer.deliver(0, 1)
    job = replayer.catch_up(files_per_batch=1)
    for commit_file in (
        tmp_path / "warehouse" / "checkpoints" / job.name / "commits"
    ).glob("*1*"):
        commit_file.unlink()
    replayer.catch_up()
    replayer.deliver(*range(2, NUM_BATCHES))
    replayer.assert_complete(replayer.catch_up())
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_customer_history_slices_hot_keys(spark, awkward_dir, tmp_path, cuts_made):
    replayer = StreamReplayer(spark, CustomerHistory, awkward_dir, tmp_path)
    for batch_indices in ((0, 1), (2, 3)):
        replayer.deliver(*batch_indices)
        job = replayer.catch_up()
    replayer.assert_complete(job)
    assert len(cuts_made) == 3 and min(cuts_made) > 3


def test_running_stream_processes_files_as_they_arrive(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    job = DailyRevenue(warehouse)
    write_feed(
        inbox / ORDERS.table / "1.parquet", ORDERS, [order_row("o1", "2025-01-01")]
    )
    query = job.follow(str(inbox), every="1 second")
    try:
        query.processAllAvailable()
        assert values(job.read(), "status", "revenue") == [("PENDING", 100)]

        update_file = tmp_path / "2.parquet"
        write_feed(
            update_file,
            ORDERS,
            [order_row("o1", "2025-01-02", status="SHIPPED", total_amount=80)],
        )
        (inbox / ORDERS.table / update_file.name).hardlink_to(update_file)
        deadline = time.monotonic() + 60
        while (
            not job.table.has_run(f"{job.name} batch 1") and time.monotonic() < deadline
        ):
            query.processAllAvailable()
        assert values(job.read(), "status", "revenue") == [("SHIPPED", 80)]
    finally:
        query.stop()


def test_stream_raises_when_existing_table_has_no_checkpoint(
    spark, warehouse, tmp_path
):
    job = OrderHub(warehouse)
    job.table.append(spark.range(1), f"{job.name} batch 0")
    write_feed(
        tmp_path / "inbox" / ORDERS.table / "1.parquet",
        ORDERS,
        [order_row("o1", "2025-01-01")],
    )
    with pytest.raises(FileNotFoundError, match="is gone"):
        job.follow(str(tmp_path / "inbox"))
