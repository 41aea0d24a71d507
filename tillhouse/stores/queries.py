"""Store queries over a warehouse, or over a folder of archived lines (`<table>.parquet`, one row per line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import union_all
from tillhouse.sources.delimited import (
    Layout,
    get_rejected_lines,
    parse_valid_rows,
    read_archived_lines,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.stores import reports
from tillhouse.stores.baskets import compute_basket_affinity
from tillhouse.stores.layouts import DATES, ITEMS, LAYOUTS, RETURNS, SALES
from tillhouse.stores.loading import skipped_lines, get_target_table


def _read_valid_rows(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> list[DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return [get_target_table(warehouse, layout).read() for layout in layouts]
    return [
        parse_valid_rows(read_archived_lines(spark, data_dir, layout), layout)
        for layout in layouts
    ]


def _read_rejected_lines(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return skipped_lines(warehouse, layout)
    return get_rejected_lines(read_archived_lines(spark, data_dir, layout), layout)


def bulk_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines rejected by the bulk load, with file name, line number and first invalid field."""
    return union_all(
        _read_rejected_lines(spark, data_dir, layout).select(
            lit(layout.table).alias("table_name"), "*"
        )
        for layout in LAYOUTS
    )


def bulk_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded sales and returns that reference a missing date, item, customer or ticket."""
    return reports.check_referential_integrity(
        _read_valid_rows(spark, data_dir, *LAYOUTS)
    )


def store_category_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly store sales and profit per category."""
    return reports.compute_category_month_sales(
        *_read_valid_rows(spark, data_dir, SALES, ITEMS, DATES)
    )


def store_item_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store item's return rate as a percentage of its quantity sold."""
    return reports.compute_item_return_rates(
        *_read_valid_rows(spark, data_dir, SALES, RETURNS)
    )


def store_basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support, confidence and lift for pairs of store items that are bought together."""
    return compute_basket_affinity(*_read_valid_rows(spark, data_dir, SALES))
