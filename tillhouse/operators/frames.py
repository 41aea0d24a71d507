"""Helpers for creating, combining and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tillhouse.sources.folders import file_size

# Below this input size, shuffle overhead outweighs the parsing time.
_MIN_REPARTITION_BYTES = 1 << 20

# JSON literals up to this length are inlined because they are too short to justify a subquery.
_MAX_LITERAL_CHARS = 1 << 13


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def json_constant(
    spark: SparkSession, text: str, schema: str, *, in_plan: bool = True, **options: str
) -> Column:
    """Parse JSON into a constant column. If `in_plan` is false, long values use a single-row scalar subquery.

    Spark renders literals in full on every adaptive plan update and retains the text of its last thousand plans.
    The subquery's local row is not rendered and does not trigger a job.
    """
    constant = from_json(lit(text), schema, options)
    if in_plan or len(text) <= _MAX_LITERAL_CHARS:
        return constant
    return spark.sql("VALUES (0)").select(constant.alias("constant")).scalar()


def create_literal_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any]],
    schema: str,
    *,
    in_plan: bool = True,
) -> DataFrame:
    """Create a small DataFrame as a constant in the query plan, without starting Python workers."""
    constant = json_constant(
        spark, json.dumps(list(rows)), f"array<struct<{schema}>>", in_plan=in_plan
    )
    return spark.range(0, 1, 1, 1).select(inline(constant))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few partitions to use half of them.

    Parsing text costs far more than shuffling it. Tiny inputs and scans with enough partitions are returned unchanged.
    """
    spark = scan_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() >= parallelism:
        return scan_df
    total_bytes = sum(file_size(spark, file) for file in scan_df.inputFiles())
    return (
        scan_df.repartition(parallelism)
        if total_bytes >= _MIN_REPARTITION_BYTES
        else scan_df
    )
