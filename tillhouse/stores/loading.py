"""Bulk load each folder of store files into a typed table in the raw layer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import union_all
from tillhouse.sources.delimited import (
    POSITION_SCHEMA,
    Layout,
    parse_lines,
    preview,
    read_lines,
    with_line_numbers,
)
from tillhouse.sources.tables import ValidatedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.stores.layouts import LAYOUTS, SALES

log = logging.getLogger(__name__)

_REJECTED_LINE_SCHEMA = "line_text string, bad_column string, bad_value string"


def get_target_table(warehouse: Warehouse, layout: Layout) -> ValidatedTable:
    """Return the table that a layout's files are loaded into."""
    return warehouse.screened_table("raw", layout.table, layout.schema)


def load_files(
    warehouse: Warehouse, source_dir: str, layout: Layout, line_sep: str = "\n"
) -> DataFrame:
    """Create or replace a table from the layout's folder under `source_dir` in one pass, and return its rows."""
    table = get_target_table(warehouse, layout)
    table.replace(
        parse_lines(
            read_lines(warehouse.spark, f"{source_dir}/{layout.folder}", line_sep),
            layout,
        )
    )
    return table.read()


def skipped_lines(warehouse: Warehouse, layout: Layout) -> DataFrame:
    """Return the lines rejected by a table's last load, with file name, line number and first invalid field."""
    table = get_target_table(warehouse, layout)
    rejected_df = table.side(
        rejected=True, schema=f"{POSITION_SCHEMA}, {_REJECTED_LINE_SCHEMA}"
    )
    positions_df = union_all(
        table.side(rejected=rejected, schema=POSITION_SCHEMA)
        for rejected in (False, True)
    )
    return with_line_numbers(rejected_df, positions_df).select(
        "file_name", "line_no", "line_text", "bad_column", "bad_value"
    )


def _get_load_counts(warehouse: Warehouse, layout: Layout) -> DataFrame:
    table = get_target_table(warehouse, layout)
    lines_df = union_all(
        table.side(rejected=rejected).selectExpr(f"{rejected} AS rejected")
        for rejected in (False, True)
    )
    return lines_df.agg(
        lit(layout.table).alias("table_name"),
        count("*").alias("lines_read"),
        count_if(~col("rejected")).alias("rows_loaded"),
        count_if("rejected").alias("lines_skipped"),
    )


def run_bulk_load(
    warehouse: Warehouse, source_dir: str, line_sep: str = "\n"
) -> DataFrame:
    """Log a preview of the sales files, load all five tables, and return row counts from the stored data."""
    for row in preview(
        read_lines(warehouse.spark, f"{source_dir}/{SALES.folder}", line_sep)
    ).collect():
        log.info("Preview of %s: %s", SALES.table, list(row))
    map_concurrently(
        warehouse.spark,
        LAYOUTS,
        lambda layout: load_files(warehouse, source_dir, layout, line_sep),
    )
    return union_all(_get_load_counts(warehouse, layout) for layout in LAYOUTS)
