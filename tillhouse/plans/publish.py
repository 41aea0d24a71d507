"""Publish a warehouse's tables as plain Parquet, for consumers that do not use this library.

A table's address is the pointer file `<target>/<layer>/<name>/current`, whose single line is the path of its
latest snapshot. The address never changes. A snapshot is fully written before the pointer is updated, and older
snapshots are retained for in-flight readers. Any Spark session can therefore read a table with

    spark.read.parquet(spark.read.text(address).first().value)
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import union_all
from tillhouse.plans.layers import TABLES_BY_LAYER, read_table
from tillhouse.sources.folders import write_text
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import STAGING_VIEWS, Staging

CATALOGUE = ("catalogue", "columns")

LayerAndName = tuple[str, str]


def publish_warehouse(
    staging: Staging, warehouse: Warehouse, target: str
) -> dict[LayerAndName, str]:
    """Publish every table and view of the three layers, and a `CATALOGUE` of their columns; return the addresses."""
    spark = warehouse.spark
    target_warehouse = Warehouse(warehouse.spark, target)
    if target_warehouse.exists():
        raise ValueError(
            f"{target} is a warehouse itself; publish to a folder of its own."
        )

    def publish(layer: str, name: str, df: DataFrame) -> str:
        table = target_warehouse.table(layer, name)
        table.replace(df)
        (snapshot_dir,), address = table.current_folders(), f"{table.folder}/current"
        write_text(spark, address, snapshot_dir)
        return address

    def read_source(name: str) -> DataFrame:
        feed = STAGING_VIEWS.get(name)
        # Only views with long text columns need to re-read the raw documents.
        if feed and feed == feed.without_long_text():
            return staging.latest(feed)
        return read_table(staging, warehouse, name)

    tables = [
        (layer, name) for layer, names in TABLES_BY_LAYER.items() for name in names
    ]
    addresses = map_concurrently(
        spark, tables, lambda table: publish(*table, read_source(table[1]))
    )
    profiles = map_concurrently(
        spark,
        tables,
        lambda table: _profile_columns(*table, read_published(spark, addresses[table])),
    )
    return addresses | {CATALOGUE: publish(*CATALOGUE, union_all(profiles.values()))}


def read_published(spark: SparkSession, address: str) -> DataFrame:
    """Read the latest published snapshot of a table."""
    return spark.read.parquet(spark.read.text(address).first().value)


def _profile_columns(layer: str, name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, data type, row count and null count."""
    profile_exprs = (
        f"('{field.name}', {ordinal}, '{field.dataType.simpleString()}', count(*), count(*) - count(`{field.name}`))"
        for ordinal, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS entries").selectExpr(
        f"'{layer}' AS layer",
        f"'{name}' AS table_name",
        "inline(entries) AS (column_name, column_no, data_type, row_count, null_count)",
    )
