"""Exact ranks and tiles over a numeric column, without sorting a table or a group in one task.

Rows are first reduced to their distinct values, so ties of any size cost one row. The values are
then cut into narrow logarithmic bands. Each band is ordered on its own, and only the bands' totals,
fewer than 23,000 for the whole 64-bit range, are ordered together.

Throughout, null is the greatest value.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    row_number,
    signum,
    when,
)

from tillhouse.functions.measures import flag
from tillhouse.operators.joins import lookup_join, split_by_key_filter
from tillhouse.operators.scratch import materialize
from tillhouse.operators.slicing import nulls_last, slice_hot_keys

# The ends of a band differ by about 0.4 percent.
_BANDS_PER_LOG_UNIT = 256


def _band(value: Column) -> Column:
    """A whole number that never falls as the value rises."""
    return floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BANDS_PER_LOG_UNIT
    )


def _preceding_weight(
    partition: Sequence[str], position: str, descending: bool
) -> Column:
    order = desc_nulls_first(position) if descending else asc_nulls_last(position)
    earlier = (
        Window.partitionBy(*partition)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_weight").over(earlier), lit(0))


def _compute_band_offsets(
    weighted: DataFrame, within: Sequence[str], descending: bool
) -> DataFrame:
    """Per group and `_band`: its `_weight`, the weight `_in_earlier_bands`, and the group's `_total`."""
    summed = weighted.groupBy(*within, "_band").agg(F.sum("_weight").alias("_weight"))
    return summed.select(
        "*",
        _preceding_weight(within, "_band", descending).alias("_in_earlier_bands"),
        F.sum("_weight").over(Window.partitionBy(*within)).alias("_total"),
    )


def _compute_value_offsets(
    df: DataFrame, value: str, weight: Column, within: Sequence[str], descending: bool
) -> DataFrame:
    """Per group and distinct value: the weight `_ahead` of it, and the group's `_total`."""
    band_key = [*within, "_band"]
    levels = (
        df.groupBy(*within, value)
        .agg(weight.alias("_weight"))
        .withColumn("_band", _band(col(value)))
    )
    in_band = levels.withColumn(
        "_in_band", _preceding_weight(band_key, value, descending)
    )
    placed = lookup_join(
        in_band,
        _compute_band_offsets(levels, within, descending).drop("_weight"),
        band_key,
        match_nulls=True,
    )
    return placed.select(
        *within, value, "_total", expr("_in_earlier_bands + _in_band AS _ahead")
    )


def compute_dense_ranks(df: DataFrame, value: str, name: str) -> DataFrame:
    """One row per distinct `value` with its rank `name`: 1 for the greatest, without gaps."""
    levels = _compute_value_offsets(df, value, lit(1), (), descending=True)
    return levels.select(value, expr("_ahead + 1").alias(name))


def compute_ranks(
    df: DataFrame,
    value: str,
    name: str,
    *,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """One row per group and distinct `value` with its rank `name`: 1 plus the greater rows.

    With `weight`, each row stands for that many rows. That gives the rank at a finer grain from an
    aggregate.
    """
    levels = _compute_value_offsets(
        df, value, F.sum(weight) if weight else count("*"), within, descending=True
    )
    return levels.select(*within, value, expr("_ahead + 1").alias(name))


def compute_tiles_by_value(
    df: DataFrame, value: str, name: str, tiles: int
) -> DataFrame:
    """One row per distinct `value` with its tile `name`, from the share of strictly smaller rows.

    Unlike with `ntile`, equal values always share a tile, so tiles can differ in size.
    """
    levels = _compute_value_offsets(df, value, count("*"), (), descending=False)
    return levels.select(
        value, expr(f"int({tiles} * _ahead DIV _total) + 1").alias(name)
    )


def build_ntile_columns(
    rows: DataFrame,
    values: Sequence[str],
    tiebreak: str,
    tiles: int,
    *,
    counts: tuple[DataFrame, str] | None = None,
    counted_by: Sequence[str] = (),
) -> list[Column]:
    """For each of `values`, an expression equal to NTILE(tiles) OVER (ORDER BY value NULLS LAST, tiebreak).

    Rather than number every row, this finds the `tiles - 1` rows at which a new tile starts; a row's
    tile then follows from comparing it with them. `tiebreak` must be unique in `rows` and not null.

    `counts` may name an aggregate of `rows` that has the values, and its column of row counts. It saves
    one pass over `rows`. If they take their values from it by a join, `counted_by` may name the keys of that
    join, which then only the rows near the start of a tile enter.
    """
    expressions = [lit(1)] * len(values)
    tie = col(tiebreak)
    for measure, first_value, first_tie in _find_tile_boundaries(
        rows, values, tiebreak, tiles, counts, counted_by
    ):
        value = col(values[measure])
        greater = (
            lit(False)
            if first_value is None
            else value.isNull() | (value > first_value)
        )
        expressions[measure] += flag(
            greater | (value.eqNullSafe(first_value) & (tie >= first_tie))
        )
    return expressions


def _find_tile_boundaries(
    rows: DataFrame,
    values: Sequence[str],
    tiebreak: str,
    tiles: int,
    counts: tuple[DataFrame, str] | None,
    counted_by: Sequence[str],
) -> list[Row]:
    """The index in `values`, the value and the tiebreak of the row that opens each tile after the first.

    The bands' totals tell which band holds such a row, and only those bands are searched.
    """
    measures = array(*values)

    def stacked(df: DataFrame, carried: Column) -> DataFrame:
        one_per_measure = df.select(
            carried, posexplode(measures).alias("_measure", "_value")
        )
        return one_per_measure.withColumn("_band", _band(col("_value")))

    summary, weight = (counts[0], col(counts[1])) if counts else (rows, lit(1))
    rows_before_tile = (
        f"_full_tiles * (_total DIV {tiles}) + least(_full_tiles, _total % {tiles})"
    )
    starts = (
        _compute_band_offsets(
            stacked(summary, weight.alias("_weight")), ["_measure"], descending=False
        )
        .withColumn(
            "_full_tiles", explode(lit(list(range(1, tiles))).cast("array<int>"))
        )
        .withColumn("_place", expr(f"{rows_before_tile} - _in_earlier_bands + 1"))
        .filter("_place BETWEEN 1 AND _weight")
        .select("_measure", "_band", "_place")
        .collect()
    )
    if not starts:
        return []

    # Stated on the value columns, the first filter reaches whichever table they come from.
    near_a_start = reduce(
        or_, (_band(measures[measure]).eqNullSafe(band) for measure, band, _ in starts)
    )
    in_band = [
        (col("_measure") == measure) & col("_band").eqNullSafe(band)
        for measure, band, _ in starts
    ]
    if counted_by:
        rows, _ = split_by_key_filter(rows, summary.filter(near_a_start), counted_by)
    candidates = materialize(
        stacked(rows.filter(near_a_start), col(tiebreak)).filter(reduce(or_, in_band))
    )
    places = array(
        *(when(band, start["_place"]) for band, start in zip(in_band, starts))
    )
    first_rows = _get_rows_at_positions(
        candidates, ["_measure", "_band"], [*nulls_last("_value"), tiebreak], places
    )
    return first_rows.select("_measure", "_value", tiebreak).collect()


def _get_rows_at_positions(
    written: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    places: Column,
) -> DataFrame:
    """The rows at a few `places`, from 1, in their key's order. Only the slices that hold one are sorted."""
    sliced = slice_hot_keys(written, keys, order_by).rows
    one_slice = [*keys, "_slice"]
    row_per_place = (
        sliced.groupBy(*one_slice)
        .agg(count("*").alias("_weight"))
        .withColumn("_ahead", _preceding_weight(keys, "_slice", descending=False))
        .withColumn("_place", explode(places))
        .filter("_place - _ahead BETWEEN 1 AND _weight")
    )
    holders = lookup_join(
        sliced, broadcast(row_per_place), one_slice, match_nulls=True, how="inner"
    )
    number = row_number().over(Window.partitionBy(*keys, "_place").orderBy(*order_by))
    return holders.withColumn("_number", number).filter("_ahead + _number = _place")
