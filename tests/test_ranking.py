"""Test distributed ranks and ntiles against the window functions that would sort all rows in one task."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc_nulls_first,
    explode,
    floor,
    lit,
    ntile,
    sequence,
)

from tests.builders import create_df, values
from tillhouse.operators.ranking import (
    compute_dense_ranks,
    build_ntile_columns,
    compute_ranks,
    compute_tiles_by_value,
)

SCHEMA = "id string, category string, amount decimal(20,2), visits bigint"


def scored_rows(spark, count):
    """Build a DataFrame with nulls, many ties, negative values and closely spaced distinct values."""
    rng = Random(count)

    def generate_amount():
        near_zero = Decimal(rng.randrange(-50, 50)) / 100
        return rng.choice(
            [
                None,
                Decimal(7),
                near_zero,
                near_zero + 10**15,
                Decimal(rng.randrange(-(10**6), 10**6)),
            ]
        )

    rows = [
        (
            f"r{n}",
            rng.choice(["a", "b", None]),
            generate_amount(),
            rng.choice([1, 1, 2, 5]),
        )
        for n in range(count)
    ]
    return create_df(spark, rows, SCHEMA)


def test_dense_ranks(spark):
    df = scored_rows(spark, 300)
    expected = df.select(
        "amount", dense_rank().over(Window.orderBy(desc_nulls_first("amount")))
    ).distinct()
    assert values(compute_dense_ranks(df, "amount", "rank")) == values(expected)


@pytest.mark.parametrize("weight", [None, "visits"])
def test_ranks_within_groups(spark, weight):
    df = scored_rows(spark, 300)
    exploded_df = df.withColumn(
        "copy", explode(sequence(lit(1), col(weight) if weight else lit(1)))
    )
    rank = F.rank().over(
        Window.partitionBy("category").orderBy(desc_nulls_first("amount"))
    )
    expected = exploded_df.select("category", "amount", rank).distinct()
    assert values(
        compute_ranks(df, "amount", "rank", within=["category"], weight=weight)
    ) == values(expected)


def test_equal_values_share_a_tile(spark):
    df = scored_rows(spark, 300)
    preceding_count = F.rank().over(Window.orderBy(asc_nulls_last("amount"))) - 1
    expected = df.select("amount", floor(4 * preceding_count / 300) + 1).distinct()
    assert values(compute_tiles_by_value(df, "amount", "tile", 4)) == values(expected)


@pytest.mark.parametrize(
    ("count", "tiles"),
    [(0, 4), (1, 4), (3, 4), (4, 4), (6, 4), (9, 1), (50, 7), (12_001, 4)],
)
def test_ntiles_for_multiple_measures(spark, count, tiles):
    df = scored_rows(spark, count)
    measures = ["visits", "amount"]
    expected = (
        ntile(tiles).over(Window.orderBy(asc_nulls_last(name), "id"))
        for name in measures
    )
    assert values(
        df.select("id", *build_ntile_columns(df, measures, "id", tiles))
    ) == values(df.select("id", *expected))


def test_ntiles_from_precomputed_counts(spark):
    df = scored_rows(spark, 101)
    (tile,) = build_ntile_columns(
        df, ["amount"], "id", 4, counts=(df.groupBy("amount").count(), "count")
    )
    expected = ntile(4).over(Window.orderBy(asc_nulls_last("amount"), "id"))
    assert values(df.select("id", tile)) == values(df.select("id", expected))
