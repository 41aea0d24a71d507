"""Test that the marts minimize shuffles of order data. All rows are synthetic."""

from threading import Barrier

import pytest

from tests.builders import create_df, values
from tests.plans import get_plan_text, count_shuffles_by
from tillhouse.marts.customers import with_order_history
from tillhouse.operators import joins
from tillhouse.operators.concurrency import map_concurrently


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_sparse_lookup_matches_left_join_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(500).selectExpr("string(nullif(id, 0)) AS key")
    lookup_df = spark.range(0, 600, 10).selectExpr(
        "string(nullif(id, 0)) AS key", "id AS found"
    )
    assert values(
        joins.sparse_lookup_join(df, lookup_df, ["key"], lookup_df)
    ) == values(df.join(lookup_df, "key", "left"))
    assert (joins.split_by_key_filter(df, lookup_df, ["key"])[0].count() == 50) == (
        words > 1
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_unmatched_ids_are_broadcast_only_within_row_limit(
    spark, monkeypatch, configure, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df = create_df(
        spark, [(1, 1), (2, 7), (3, None), (4, 8), (5, 7)], "number int, id bigint"
    )
    resolved = joins.nullify_keys_via_anti_join(df, spark.range(5), "id", df)
    assert count_shuffles_by("id", get_plan_text(resolved)) == (1 if limit == 1 else 0)
    assert values(resolved) == [(1, 1), (2, None), (3, None), (4, None), (5, None)]


def test_customer_lookup_reuses_order_history_shuffle(spark, configure, cuts_made):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders = spark.range(300).selectExpr(
        "string(id) AS order_id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id END AS customer_id",
        "date_add('2024-01-01', int(id % 7)) AS order_date",
    )
    customers = create_df(
        spark,
        [(None, "unknown"), (0, "hot"), (2, "rare")],
        "customer_id bigint, name string",
    )
    actual = with_order_history(orders, totals=False, per_customer=customers)
    assert (
        cuts_made
        and get_plan_text(actual).partition("Range (")[0].count("Exchange") == 1
    )
    expected = joins.lookup_join(
        with_order_history(orders, totals=False),
        customers,
        ["customer_id"],
        match_nulls=True,
    )
    assert values(actual, *expected.columns) == values(expected)


def test_concurrent_actions_have_isolated_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_read_label(label):
        spark.sparkContext.setLocalProperty("label", label)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("label")

    assert map_concurrently(spark, "ab", set_and_read_label) == {"a": "a", "b": "b"}
