"""Test source targets, the knapsack solver against brute force, and mixing on skewed and edge-case rows."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import create_df, values
from tests.llm.corpora import (
    BLANK_TEXTS,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words_of,
)
from tillhouse.llm.mixing import cyclic_weights, fit_budget, mix_sources, plan_mix
from tillhouse.llm.words import word_count

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def create_weights_df(spark, *rows):
    return create_df(spark, rows, "source string, weight double")


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force_optimum(counts_by_length, budget_fraction):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    budget = int(budget_fraction * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    errors = (
        abs(lengths @ candidate - budget)
        for candidate in product(*map(range, counts + 1))
    )
    assert abs(lengths @ selected_counts - budget) == min(errors)


def test_meets_large_budget_exactly_and_samples_rare_lengths_proportionally():
    lengths = np.arange(1, 20_001)
    counts = np.maximum(10**9 // lengths**3, 1)
    budget = int(0.3 * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    assert selected_counts[10_000:].mean() == pytest.approx(0.3, abs=0.03)


def test_redistributes_excess_from_capped_sources_and_meets_all_targets(spark):
    rows = [
        *((doc_id, "a", 10) for doc_id in range(10)),
        *((doc_id, "b", 1 + doc_id % 7) for doc_id in range(100, 800)),
        *((doc_id, "c", 7) for doc_id in range(1000, 3000)),
        *((doc_id, "c", doc_id % 50) for doc_id in range(3000, 3100)),
        *((doc_id, None, 1 + doc_id % 9) for doc_id in range(4000, 4900)),
    ]
    weights_df = create_weights_df(
        spark,
        ("a", 10.0),
        ("b", 1.0),
        ("b", 3.0),
        ("c", 2.0),
        (None, 1.0),
        ("absent", 50.0),
    )

    def build_plan(input_rows):
        docs = create_df(spark, input_rows, "doc_id long, source string, words int")
        return plan_mix(docs, weights_df, size=col("words"))

    plan_rows = build_plan(rows).collect()
    remaining_budget = sum(size for *_, size in rows) - 3 * 100 - 3 * 2800
    targets = {
        "a": 300,
        "b": 8400,
        "c": 2 * remaining_budget / 3,
        None: remaining_budget / 3,
    }
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.size * row.copies for row in source_rows) == round(target)
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )
    assert values(build_plan(reversed(rows))) == sorted(map(tuple, plan_rows))


@pytest.mark.parametrize(
    "doc_id", ["id", "if(id % 3 = 0, NULL, id DIV 4)"], ids=["unique ids", "shared ids"]
)
def test_meets_targets_when_partitioning_changes_between_passes(
    spark, configure, doc_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_df = spark.range(3000).repartition("id")
    docs = ids_df.selectExpr(
        f"{doc_id} AS doc_id", "string(id % 2) AS source", "1 + id DIV 4 % 250 AS words"
    )
    plan_df = plan_mix(
        docs, create_weights_df(spark, ("0", 2.0), ("1", 1.0)), size=col("words")
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    source_totals_df = plan_df.groupBy("source").agg(F.sum(col("size") * col("copies")))
    assert values(source_totals_df) == [("0", 251_000), ("1", 125_500)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *[(7, "same", "one\ttwo")] * 50,
        *[(None, "same", "three four")] * 50,
        *((doc_id, "wordless", text) for doc_id, text in enumerate(BLANK_TEXTS)),
        (8, "unweighted", "long " * 99_800),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "copies", "target", "weight"
    )
    mixed_df = mix_sources(
        docs,
        create_weights_df(spark, ("same", 1.0), ("wordless", 1.0)),
        size=word_count("text"),
        share=0.0026,
    )
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(
        mixed_rows
    )
    assert Counter(row.source for row in mixed_rows for _ in words_of(row.text)) == {
        "same": 260
    }


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark,
        [(None,), ("é",), ("a",), ("Z",), ("a",), ("😀",), ("\uffff",)],
        "source string",
    )
    assert dict(values(cyclic_weights(docs, (5, 2, 1)))) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        "\uffff": 5,
        "😀": 2,
        None: 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    plan_df = plan_mix(docs, cyclic_weights(docs, [1]), size=word_count("text"))
    assert values(plan_df, "size", "source_size", "target", "copies") == [
        (0, 0, 0, 0)
    ] * len(rows)
