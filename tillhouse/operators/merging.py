"""Upserts that record the merge action applied to each row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillhouse.operators.scratch import materialize
from tillhouse.sources.tables import KeyedTable


def merge_action(is_new: Column, is_changed: Column) -> Column:
    """Classify each row as 'inserted', 'updated' or 'unchanged'."""
    return (
        when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
        .alias("merge_action")
    )


def detect_changes(
    source_df: DataFrame, table: KeyedTable, compare_col: str
) -> DataFrame:
    """Return the source rows that are new or differ in `compare_col`, with their `merge_action`.

    `source_df` must be unique on the table's keys.
    """
    if not table.exists():
        return source_df.withColumn("merge_action", lit("inserted"))
    source_df = materialize(source_df)
    target_df = table.rows_with(source_df.select(*table.keys)).select(
        *table.keys, struct(compare_col).alias("_stored")
    )
    action = merge_action(isnull("_stored"), col("_stored") != struct(compare_col))
    classified_df = source_df.join(target_df, table.keys, "left").select(
        *source_df.columns, action
    )
    return classified_df.filter("merge_action != 'unchanged'")


def merge(table: KeyedTable, changes_df: DataFrame, run_id: str) -> None:
    """Upsert rows that have a `merge_action`, recording the run ID in `merged_by`."""
    table.upsert(changes_df.withColumn("merged_by", lit(run_id)), run_id)


def read_with_merge_action(table: KeyedTable, run_id: str) -> DataFrame:
    """Read the full table with each row's `merge_action` for `run_id`, which must be the latest run."""
    action = when(col("merged_by") == run_id, col("merge_action")).otherwise(
        "unchanged"
    )
    return table.read().withColumn("merge_action", action).drop("merged_by")
