"""Test that sliced running measures match standard window functions and that hot keys are split."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lag, last, lead, lit, row_number

from tests.builders import create_df, values
from tillhouse.operators.history import as_of_join
from tillhouse.operators.running import (
    Lead,
    LastNonNull,
    Lag,
    RunningSum,
    with_running_measures,
)
from tillhouse.operators.slicing import nulls_last, slice_hot_keys


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events with two hot keys (one null), many small keys and long runs of null amounts."""
    rng = Random(3)
    rows = [
        (
            rng.choice([1, None, rng.randrange(2, 60)]),
            rng.choice(
                [
                    None,
                    *(
                        datetime(2025, 1, 1) + timedelta(microseconds=offset)
                        for offset in range(4)
                    ),
                ]
            ),
            f'"{i}" \U0001f600',
            rng.choice([None] * 12 + [Decimal("1.25"), Decimal("-3")]),
        )
        for i in range(400)
    ]
    return create_df(
        spark, rows, "key bigint, time timestamp_ntz, id string, amount decimal(10,2)"
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 50, None])
def test_running_measures_match_window_functions_for_any_slice_size(events, slice_rows):
    window = Window.partitionBy("key").orderBy(asc_nulls_last("time"), "id")
    expected_df = events.select(
        "*",
        F.sum("amount").over(window),
        row_number().over(window),
        last("amount", ignorenulls=True).over(window),
        lag("amount").over(window),
        lead("time").over(window),
    )
    actual_df = with_running_measures(
        events,
        ["key"],
        [*nulls_last("time"), "id"],
        slice_rows=slice_rows,
        total=RunningSum("amount"),
        number=RunningSum(lit(1)),
        known=LastNonNull("amount"),
        before=Lag("amount"),
        after=Lead("time"),
    )
    assert values(actual_df) == values(expected_df)


def test_hot_key_is_split_despite_ties_on_first_sort_column(spark):
    skewed_df = spark.range(150_000).selectExpr(
        "if(id < 50000, 0, id) AS key", "DATE '2025-01-01' AS day", "id"
    )
    slices = slice_hot_keys(skewed_df, ["key"], ["day", "id"])
    assert slices.hot_rows.count() == 50_000
    assert (
        slices.rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 10_000
    )


def test_small_keys_are_not_split(spark):
    assert (
        slice_hot_keys(
            spark.range(50_000).selectExpr("id DIV 10 AS key", "id"), ["key"], ["id"]
        ).hot_rows
        is None
    )


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = Random(5)
    keys = [1, 1, 2, 3, None]
    times = [None, *range(40)]
    event_rows = [
        (event_id, rng.choice(keys), rng.choice(times)) for event_id in range(15_000)
    ]
    versions = [
        (key, start, f"{key}@{start}")
        for key in (1, 2, None)
        for start in rng.sample(range(5, 40), 6)
    ]

    def get_version_as_of(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (start, name)
            for version_key, start, name in versions
            if version_key == key and start <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        create_df(spark, event_rows, "id int, key int, time int"),
        create_df(spark, versions, "key int, start int, name string"),
        "key",
        event_id="id",
        at=col("time"),
        start="start",
    )
    assert values(joined_df, "id", "version.name") == [
        (event_id, get_version_as_of(key, time)) for event_id, key, time in event_rows
    ]
