"""Order-preserving salting: split each hot key into contiguous range slices of roughly equal size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    expr,
    get,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillhouse.functions.measures import flag
from tillhouse.operators.frames import json_constant

# Approximate cap on the number of split points. The slice size grows with the table to stay within it.
MAX_SPLIT_POINTS = 20_000

# Keep slices smaller than shuffle partitions, so several can hash to one partition without causing skew.
_SLICES_PER_PARTITION = 8
_MIN_SLICE_ROWS = 4_000
_SAMPLES_PER_SLICE = 20

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class Slices(NamedTuple):
    """All rows and the hot-key subset, each with a sort key (`_position`) and a slice index (`_slice`).

    `_slice` is non-decreasing in `_position`. It is null for keys that are too small to need splitting.
    `hot_rows` is None if there are no hot keys.
    """

    rows: DataFrame
    hot_rows: DataFrame | None


def nulls_last(name: str) -> list[Column]:
    """Return the `order_by` expressions that sort a column with nulls last."""
    return [isnull(name), F.col(name)]


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_rows: int | None = None,
) -> Slices:
    """Split keys with more than about `slice_rows` rows into slices, in ascending order with nulls first.

    The default slice size is derived from the number of shuffle partitions. Split points are embedded
    in the plan as literals, so slice assignment is deterministic across task retries.
    """
    sort_cols = (
        F.col(col) if isinstance(col, str) else col for col in (*keys, *order_by)
    )
    positioned_df = df.withColumn(
        "_position",
        struct(*(col.alias(f"part_{i}") for i, col in enumerate(sort_cols))),
    )
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hot_keys, split_points = _sample_split_points(
        positioned_df, expr(key_hash), slice_rows
    )
    if not split_points:
        return Slices(positioned_df.withColumn("_slice", lit(None).cast("int")), None)
    is_hot = expr(f"{key_hash} IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)})")
    sliced_df = count_cuts(
        positioned_df, "_position", split_points, "_slice", where=is_hot
    )
    return Slices(sliced_df, sliced_df.filter(is_hot))


def repartition_unless_skewed(materialized_df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` so that all windows and aggregations that include it share one shuffle.

    If there is a hot key, return the input unchanged; each of those steps then reduces the skew before its own shuffle.
    """
    is_balanced = (
        slice_hot_keys(materialized_df.select(key), [key], []).hot_rows is None
    )
    return materialized_df.repartition(key) if is_balanced else materialized_df


def _sample_split_points(
    df: DataFrame, key_hash: Column, slice_rows: int | None
) -> tuple[list[int], list[str]]:
    """Return the hot-key hashes and their sorted split points as JSON, evenly spaced over a bounded sample."""
    total_rows = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = slice_rows or max(
        _MIN_SLICE_ROWS, total_rows // (_SLICES_PER_PARTITION * num_partitions)
    )
    slice_rows = max(slice_rows, total_rows // MAX_SPLIT_POINTS + 1)
    if total_rows <= slice_rows:
        return [], []

    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    sorted_points = sort_array(collect_list("_position"))
    return (
        df.sample(stride / slice_rows, seed=1)
        .withColumn(
            "_number",
            row_number().over(Window.partitionBy(key_hash).orderBy("_position")),
        )
        .filter(F.col("_number") % stride == 0)
        .agg(
            collect_set(key_hash),
            transform(
                sorted_points, lambda x: to_json(x, _MICROSECOND_TIMESTAMP_OPTIONS)
            ),
        )
        .first()
    )


def count_cuts(
    df: DataFrame,
    position: str,
    cuts_as_json: Sequence[str],
    name: str,
    *,
    where: Column | None = None,
    in_plan: bool = True,
) -> DataFrame:
    """Add column `name`: the number of sorted split points <= the struct `position`, or null unless `where` holds.

    Uses a binary search with one projection per step. With `in_plan=False`, the split points do not bloat the
    plan string, but `name` must not be filtered on: that would double the subqueries at every step.
    """
    # Parsed split points have nullable fields. Casting positions to that type up front avoids a cast per comparison.
    point_type = df.schema[position].dataType.simpleString()
    search_index = F.col(name)
    initial_index = lit(0) if where is None else when(where, 0)
    result_df = df.withColumns(
        {position: F.col(position).cast(point_type), name: initial_index}
    )
    for power in reversed(range(len(cuts_as_json).bit_length())):
        pivots_json = ",".join(cuts_as_json[2**power - 1 :: 2 ** (power + 1)])
        pivots = json_constant(
            df.sparkSession,
            f"[{pivots_json}]",
            f"array<{point_type}>",
            in_plan=in_plan,
            **_MICROSECOND_TIMESTAMP_OPTIONS,
        )
        pivot = get(pivots, search_index)
        result_df = result_df.withColumn(
            name, 2 * search_index + flag(pivot <= F.col(position))
        )
    return result_df
