"""Test vector search against brute force, and check the estimator's bias and error bounds."""

import math

import numpy as np
import pyarrow as pa

from tests.builders import create_df, values
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import Quantiser, build_vector_index, nearest_neighbours


def embeddings(spark, rows):
    return create_df(spark, rows, "vec_id long, embedding array<double>")


def test_estimates_are_unbiased_with_calibrated_standard_error():
    rng = np.random.default_rng(0)
    vectors = 3 + rng.normal(size=(2000, 24)) * rng.uniform(0.1, 5, size=(2000, 1))
    quantiser = Quantiser(
        vectors.mean(axis=0), np.linalg.qr(rng.normal(size=(256, 24)))[0].T
    )
    estimates = quantiser.estimates(
        vectors[:100], pa.table(dict(quantiser.encode(vectors)))
    )
    z_scores = np.array(
        [
            (estimate - vectors @ query) / std_err
            for query, (estimate, std_err) in zip(vectors, estimates)
        ]
    )
    assert abs(z_scores.mean()) < 0.05 and 0.85 < z_scores.std() < 1.05
    assert (z_scores < -3).mean() < 0.003


def test_recall_across_blocks_with_varying_norms_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_BITS", 256 * 250)
    rng = np.random.default_rng(1)
    vectors = 1 + rng.normal(size=(1200, 32)) * rng.uniform(0.5, 2, size=(1200, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = values(
        nearest_neighbours(
            build_vector_index(df, sample_rows=50), df.filter("vec_id % 4 = 0"), 10
        )
    )

    expected = set()
    for query_id in range(0, 1200, 4):
        ranking = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        expected |= {(query_id, vec_id) for vec_id in ranking[ranking != query_id][:10]}
    assert [(query_id, rank) for query_id, rank, *_ in actual] == [
        (q, r) for q in range(0, 1200, 4) for r in range(1, 11)
    ]
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.99 * len(expected)
    assert all(
        math.isclose(score, vectors[query_id] @ vectors[vec_id])
        for query_id, _, vec_id, score in actual
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (-5, [2.0, 1.0]),
        (3, [2.0, 7.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(embeddings(spark, rows), "vector", "serial", "score")
    actual = nearest_neighbours(
        build_vector_index(df), df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert values(actual) == [(0, 1, -5, 2), (0, 2, 3, 2), (0, 3, 3, 2), (0, 4, 4, -1)]


def test_ties_are_broken_by_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(100)])
    actual = nearest_neighbours(build_vector_index(df), df.filter("vec_id = 1"), 3)
    assert values(actual, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_returns_empty_result_without_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0])])
    assert nearest_neighbours(build_vector_index(empty_df), single_row_df, 5).isEmpty()
    assert nearest_neighbours(
        build_vector_index(single_row_df), single_row_df, 5
    ).isEmpty()
