"""Trial runs of the jobs: each builds a temporary warehouse from the given raw tables and returns its report."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_all
from tillhouse.operators.scratch import create_scratch_folder
from tillhouse.periods import PREVIOUS_CLOSE, REPORT_DATE
from tillhouse.plans.ingest import run_ingestion
from tillhouse.plans.layers import LAYERS, read_table
from tillhouse.plans.publish import CATALOGUE, publish_warehouse, read_published
from tillhouse.plans.transform import TransformRun
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import HUBS

# Successive partial rebuild requests, and each table's columns where null means an unmatched customer or product.
_REBUILD_REQUESTS = (
    ("fact_inventory",),
    ("fact_orders",),
    (
        "wide_orders",
        "fact_orders",
        "dim_customer",
        "sat_customer_details",
        "hub_customer",
    ),
)
_REFERENCES = {
    **dict.fromkeys(
        ["hub_customer", "sat_customer_details", "dim_customer", "dim_product"],
        (None, None),
    ),
    **dict.fromkeys(["fact_orders", "fact_returns"], ("customer_sk", "product_sk")),
    "fact_inventory": (None, "product_sk"),
    "wide_orders": ("customer_id", "product_id"),
}


def _create_initial_run(
    spark: SparkSession, data_dir: str, run_date: date
) -> TransformRun:
    staging = Staging.open(spark, data_dir).parsed_once()
    return TransformRun(
        staging, Warehouse.temporary(spark), run_date, f"transform {run_date}"
    )


def ingest_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tables in `data_dir` as one delivery and return landed and rejected row counts per feed and day."""
    return run_ingestion(
        Warehouse.temporary(spark),
        data_dir,
        "delivery",
        retry_delay=timedelta(seconds=1),
    )


def transform_daily_run(
    spark: SparkSession, data_dir: str, *, run_date: date = REPORT_DATE
) -> DataFrame:
    """Build and validate all layers and return the row count of every table."""
    return _create_initial_run(spark, data_dir, run_date).run()


def transform_gated_run(
    spark: SparkSession, data_dir: str, *, run_date: date = REPORT_DATE
) -> DataFrame:
    """Build the layers until one fails a blocking column test, and return each layer's outcome."""
    return _create_initial_run(spark, data_dir, run_date).run_gated()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and report, per hub and mart, the staged keys that are missing or have mismatched values."""
    run = _create_initial_run(spark, data_dir, REPORT_DATE)
    for layer in LAYERS:
        run.build(layer)
    return run.reconcile()


def vault_incremental_run(
    spark: SparkSession, data_dir: str, *, first_run_through: date = PREVIOUS_CLOSE
) -> DataFrame:
    """Report what an incremental run adds to each history table when interrupted after the hubs and resumed."""
    staging = Staging.open(spark, data_dir).parsed_once()
    vault = Vault(Warehouse.temporary(spark), on_time=True)
    vault.load(staging, "first run", through=first_run_through)
    vault.load(staging, "second run", models=HUBS)
    vault.load(staging, "second run")
    return vault.report("second run")


def model_rebuild_run(
    spark: SparkSession, data_dir: str, *, built_through: date = PREVIOUS_CLOSE
) -> DataFrame:
    """Refresh a stale warehouse a few models at a time; report row and unmatched key counts after each request."""
    staging = Staging.open(spark, data_dir).parsed_once()
    warehouse = Warehouse.temporary(spark)
    TransformRun(
        staging, warehouse, built_through, "first build", through=built_through
    ).run()

    def get_table_stats(
        name: str, request_no: int, model_names: tuple[str, ...]
    ) -> DataFrame:
        null_counts = [
            f"count_if({column} IS NULL)" if column else "bigint(NULL)"
            for column in _REFERENCES[name]
        ]
        stats_df = read_table(staging, warehouse, name).selectExpr(
            str(request_no),
            f"'{name}'",
            str(name in model_names),
            "count(*)",
            *null_counts,
        )
        return stats_df.toDF(
            "request_no",
            "table_name",
            "rebuilt",
            "row_count",
            "no_customer",
            "no_product",
        )

    table_stats = []
    for request_no, model_names in enumerate(_REBUILD_REQUESTS, start=1):
        TransformRun(staging, warehouse, REPORT_DATE, f"request {request_no}").rebuild(
            model_names
        )
        table_stats += [
            get_table_stats(name, request_no, model_names) for name in _REFERENCES
        ]
    return union_all(table_stats)


def warehouse_publish_run(
    spark: SparkSession, data_dir: str, *, run_date: date = REPORT_DATE
) -> DataFrame:
    """Build all layers, publish them for external consumers, and return the column catalogue."""
    run = _create_initial_run(spark, data_dir, run_date)
    run.run()
    return read_published(
        spark,
        publish_warehouse(run.staging, run.warehouse, create_scratch_folder(spark))[
            CATALOGUE
        ],
    )
