"""The nightly pipeline for a persistent warehouse: run ingestion, then the transform job."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, zeroifnull

from tillhouse.functions.load_times import (
    LOAD_ZONE,
    timestamp_literal,
    scheduled_load_utc,
)
from tillhouse.functions.measures import as_money_or_zero
from tillhouse.operators.frames import union_all
from tillhouse.operators.scratch import materialize_with_cleanup
from tillhouse.plans.ingest import ReadDelivery, run_ingestion
from tillhouse.plans.layers import written_table
from tillhouse.plans.transform import TransformRun
from tillhouse.sources.feeds import FEEDS, read_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging

_ROW_COUNT_TABLES = "stg_orders hub_order dim_customer dim_product fact_orders fact_returns fact_inventory wide_orders".split()


def run_nightly(
    warehouse: Warehouse,
    delivery_dir: str,
    run_date: date,
    run_id: str,
    *,
    zone: str = LOAD_ZONE,
    read: ReadDelivery = read_feed,
    delivered_at: datetime | None = None,
) -> DataFrame:
    """Ingest a delivery, process all landed data through every layer, and return a one-row run summary.

    To pick up a late delivery, rerun the same date with a new `run_id`. Reusing a `run_id` only resumes
    that run's unfinished steps.
    """

    def transform() -> DataFrame:
        run = TransformRun(
            Staging.over_warehouse(warehouse), warehouse, run_date, run_id
        )
        run.run()
        load_time = timestamp_literal(scheduled_load_utc(run_date, zone))
        return _build_run_summary(run).select(
            lit(run_date).alias("run_date"), load_time.alias("load_time_utc"), "*"
        )

    run_ingestion(
        warehouse, delivery_dir, run_id, read=read, zone=zone, delivered_at=delivered_at
    )
    return materialize_with_cleanup(warehouse.spark, transform)


def _build_run_summary(run: TransformRun) -> DataFrame:
    """Return the run's landed row count, the row counts of the main tables, and the order fact totals."""
    tables = {
        "landed": union_all(
            run.warehouse.raw_table(feed).written_by(run.run_id).select()
            for feed in FEEDS
        )
    }
    tables |= {
        name: written_table(run.staging, run.warehouse, name)
        for name in _ROW_COUNT_TABLES
    }
    orders_df = tables["fact_orders"].select(
        isnull("customer_sk").alias("no_customer"), "is_returned", "total_amount"
    )
    return union_all(
        [
            orders_df,
            *(df.select(lit(name).alias("table_name")) for name, df in tables.items()),
        ]
    ).agg(
        *(count_if(col("table_name") == name).alias(f"{name}_rows") for name in tables),
        count_if("no_customer").alias("no_customer"),
        zeroifnull(F.sum("is_returned")).alias("returned_orders"),
        as_money_or_zero(F.sum("total_amount")).alias("revenue"),
    )
