"""Versioned history: daily load assignment, change detection and point-in-time joins."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, greatest, isnotnull, lag, lead, lit, struct

from tillhouse.functions.load_times import timestamp_literal, first_load_day, load_time
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.running import LastNonNull, with_running_measures
from tillhouse.operators.scratch import materialize


def with_load_date(df: DataFrame, next_load: datetime | None = None) -> DataFrame:
    """Add `load_date`, the time of the first load that includes the row.

    Loads before `next_load` have already completed, so older rows are assigned to `next_load`.
    """
    first_load = load_time(first_load_day(col("ingested_at")))
    return df.withColumn(
        "load_date",
        greatest(first_load, timestamp_literal(next_load)) if next_load else first_load,
    )


def get_daily_versions(
    df: DataFrame, key: str, next_load: datetime | None = None
) -> DataFrame:
    """Return the latest ingested row for each non-null key and load date.

    This replays any number of daily loads in one pass. Keeping at most one row per key and day
    also bounds the size of the per-key window partitions in this module.
    """
    dated_df = with_load_date(df.filter(isnotnull(key)), next_load)
    return get_latest_per_key(dated_df, [key, "load_date"], ["ingested_at"])


def filter_changed_versions(
    daily_df: DataFrame,
    history_df: DataFrame | None,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of `daily_df` whose tracked columns differ from the key's previous version.

    The previous version is the preceding row in `daily_df`, falling back to the key's latest row in
    `history_df`. All history rows must predate the incoming rows. Comparison is null-safe, and a key's
    first version counts as a change.
    """
    versions_df = daily_df.withColumn("_incoming", lit(True))
    if history_df is not None:
        versions_df = materialize(versions_df, dense=True)
        versions_df = union_all(
            [
                versions_df,
                filter_by_keys(
                    history_df.select(key, time_col, *tracked_cols), versions_df, key
                ),
            ]
        )
    tracked_values = struct(*tracked_cols)
    is_unchanged = (
        lag(tracked_values)
        .over(Window.partitionBy(key).orderBy(time_col))
        .eqNullSafe(tracked_values)
    )
    return (
        versions_df.withColumn("_same", is_unchanged)
        .filter("_incoming AND NOT _same")
        .select(*daily_df.columns)
    )


def with_version_end(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Add column `end` with the start of the key's next version, or null for the current version."""
    return versions.withColumn(
        end, lead(start).over(Window.partitionBy(key).orderBy(start))
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    event_id: str,
    at: Column,
    start: str
) -> DataFrame:
    """Add a `version` struct to each event with the key's latest version starting at or before `at`.

    The struct is null if no version matches, or if the key or timestamp is null. Events and versions are
    unioned into one timeline rather than joined, so cost scales with the sum of their sizes, not the product.
    """
    timeline_df = union_all(
        [
            events.withColumns({"_at": at, "_is_event": lit(True)}),
            versions.filter(isnotnull(key)).select(
                key,
                col(start).alias("_at"),
                lit(False).alias("_is_event"),
                struct(*(name for name in versions.columns if name != key)).alias(
                    "_starting"
                ),
            ),
        ]
    )
    filled_df = with_running_measures(
        materialize(timeline_df),
        [key],
        ["_at", "_is_event", event_id],
        version=LastNonNull("_starting"),
    )
    return filled_df.filter("_is_event").select(*events.columns, "version")
