"""Skew-tolerant window functions: running sum, forward fill, lag and lead.

A standard window sorts all rows of a key in a single task. Here, each hot key is range-partitioned into
slices of roughly equal size, and the window is evaluated per slice. The partial results are then
corrected using one summary row per slice. The output matches a standard window regardless of the
split points, and the rows are still shuffled only once.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.slicing import Slices, slice_hot_keys

_FRAME_THROUGH_CURRENT_ROW = (Window.unboundedPreceding, 0)
_FRAME_BEFORE_CURRENT_ROW = (Window.unboundedPreceding, -1)
_UNSLICED = -1


class WindowMeasure(ABC):
    """A window function that can be computed per slice and corrected afterwards."""

    def __init__(self, value: Column | str) -> None:
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Compute the partial result using only the rows in this slice."""

    @abstractmethod
    def summary(self, position: Column) -> Column:
        """Aggregate this slice into the state that other slices need. `position` defines the row order."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the carryover into this slice from the key's other slices."""

    def combine(self, partial_result: Column, carryover: Column) -> Column:
        """Combine the partial result and the carryover into the final value."""
        return coalesce(partial_result, carryover)


class RunningSum(WindowMeasure):
    """Cumulative sum per key through the current row; null until the first non-null value."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            row_window.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
        )

    def summary(self, position: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW))

    def combine(self, partial_result: Column, carryover: Column) -> Column:
        return coalesce(partial_result + carryover, partial_result, carryover)


class LastNonNull(WindowMeasure):
    """The latest non-null value up to and including the current row (forward fill)."""

    def within(self, row_window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(
            row_window.rowsBetween(*_FRAME_THROUGH_CURRENT_ROW)
        )

    def summary(self, position: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), position))

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(*_FRAME_BEFORE_CURRENT_ROW)
        )


class _OffsetMeasure(WindowMeasure):
    """An adjacent row's value, wrapped in a struct to distinguish a null value from a missing row."""

    def __init__(self, value: Column | str) -> None:
        super().__init__(value)
        self.boxed = struct(self.value.alias("value"))

    def combine(self, partial_result: Column, carryover: Column) -> Column:
        return coalesce(partial_result, carryover).getField("value")


class Lag(_OffsetMeasure):
    """The value from the previous row with the same key."""

    def within(self, row_window: WindowSpec) -> Column:
        return lag(self.boxed).over(row_window)

    def summary(self, position: Column) -> Column:
        return max_by(self.boxed, position)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)


class Lead(_OffsetMeasure):
    """The value from the next row with the same key."""

    def within(self, row_window: WindowSpec) -> Column:
        return lead(self.boxed).over(row_window)

    def summary(self, position: Column) -> Column:
        return min_by(self.boxed, position)

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    slice_rows: int | None = None,
    per_key: DataFrame | None = None,
    widen: Callable[[DataFrame], DataFrame] | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by `keys` and sorted by `order_by` ascending, nulls first.

    Null keys form one group, and `order_by` must be unique within each key. `df` should be materialized,
    because some of its columns are rescanned to find and summarize the slices.

    `per_key` must be unique on `keys`. Its other columns are joined without another shuffle of the input
    rows, and null keys never match. `widen` is an optional transform that adds columns before the window
    is applied. Unlike transformations in the lineage of `df`, it runs only once.
    """
    slices = slice_hot_keys(df, keys, order_by, slice_rows)
    slice_keys = [*keys, "_slice"]
    partition_cols = list(keys) if slices.hot_rows is None else slice_keys
    row_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    sliced_df = slices.rows.drop("_position").fillna({"_slice": _UNSLICED})
    sliced_df = widen(sliced_df) if widen else sliced_df
    partial_df = sliced_df.withColumns(
        {name: measure.within(row_window) for name, measure in measures.items()}
    )
    lookup_cols = (
        []
        if per_key is None
        else [name for name in per_key.columns if name not in keys]
    )
    if lookup_cols:
        partial_df = partial_df.join(
            _replicate_per_slice(per_key, keys, slices), partition_cols, "left"
        )
    if slices.hot_rows is None:
        partial_df = partial_df.withColumns(
            {f"_carried_{name}": lit(None) for name in measures}
        )
    else:
        partial_df = lookup_join(
            partial_df,
            broadcast(_compute_slice_carryover(slices.hot_rows, keys, measures)),
            slice_keys,
            match_nulls=True,
        )
    return partial_df.select(
        *sliced_df.drop("_slice").columns,
        *lookup_cols,
        *(
            measure.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _replicate_per_slice(
    per_key: DataFrame, keys: Sequence[str], slices: Slices
) -> DataFrame:
    """Replicate each row of `per_key` once per slice of its key."""
    if slices.hot_rows is None:
        return per_key
    hot_key_slices = broadcast(slices.hot_rows.select(*keys, "_slice").distinct())
    return lookup_join(per_key, hot_key_slices, keys).fillna({"_slice": _UNSLICED})


def _compute_slice_carryover(
    hot_rows: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute the carryover for each slice of a hot key. Returns at most `2 * MAX_SPLIT_POINTS` rows."""
    summaries_df = hot_rows.groupBy(*keys, "_slice").agg(
        *(
            measure.summary(col("_position")).alias(name)
            for name, measure in measures.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    return summaries_df.select(
        *keys,
        "_slice",
        *(
            measure.carried(col(name), slice_window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )
