"""Test the quality classifier on held-out rows and edge cases, and against the closed-form Gaussian density."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import create_df, values
from tests.llm.corpora import BLANK_TEXTS, prose, texts, with_conflicting_columns
from tillhouse.llm.quality import (
    STATISTICS,
    classify_quality,
    document_statistics,
    fit_quality,
    text_statistics,
)

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: " ".join(text.split()[:3] * 40),
)


def document(doc_id):
    text = prose(doc_id, Random(doc_id).randint(40, 300))
    return (
        text if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % len(TEXT_CORRUPTIONS)](text)
    )


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, quality int")


ROWS = [(doc_id, document(doc_id)) for doc_id in range(400)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def test_classifies_held_out_and_edge_case_rows(spark):
    trailing_junk_text = prose(1, 200) + " " + prose(2, 100_000).upper()
    edge_case_rows = [
        (None, document(1)),
        *[(500, document(1))] * 2,
        (501, trailing_junk_text),
        *enumerate(BLANK_TEXTS, 600),
    ]
    edge_case_labels = [(None, 1), (0, 0), (1, None), (2, 7), (9999, 0)]
    docs = with_conflicting_columns(
        texts(spark, ROWS + edge_case_rows), "score", "quality", "statistics"
    )
    actual = classify_quality(
        docs, with_conflicting_columns(labels(spark, LABELS + edge_case_labels), "text")
    ).collect()

    assert len(actual) == len(ROWS + edge_case_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    scores = {row.doc_id: row.score for row in actual}
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == (doc_id % 4 > 0) for doc_id in range(200, 400)]
        )
        >= 0.98
    )
    assert (
        scores[None] == scores[500] == scores[1]
        and scores[600] == scores[601]
        and scores[501] < 0.5
    )


def test_fit_without_shrinkage_uses_sample_mean_and_covariance(spark):
    features = np.random.default_rng(0).normal(size=(300, len(STATISTICS))) * np.arange(
        1, len(STATISTICS) + 1
    )
    stats_df = create_df(
        spark, enumerate(features.tolist()), "doc_id long, statistics array<double>"
    ).repartition(3)
    good_class = fit_quality(
        stats_df,
        labels(spark, [(n, int(n < 200)) for n in range(300)]),
        pooling=0,
        ridge=0,
    ).good

    covariance = np.cov(features[:200].T, bias=True)
    centred = features - features[:200].mean(axis=0)
    mahalanobis_sq = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
    expected = (
        np.log(201 / 302) - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
    )
    np.testing.assert_allclose(good_class.log_density(features), expected)


def test_text_statistics_match_known_values_regardless_of_adjacent_rows():
    text = "Ab Ab 12, c$\nAb Ab 12,"
    actual = text_statistics(pa.array(["12, Ab Ab", text, "12, c$"]))[1]
    np.testing.assert_allclose(np.expm1(actual[:2]), [7, 16 / 7])
    np.testing.assert_allclose(
        np.sin(actual[2:7]) ** 2 * (len(text) + 1), [4, 4, 2, 1, 1]
    )
    np.testing.assert_allclose(np.sin(actual[7:]) ** 2 * 7, [7, 1, 2, 4, 1])


@pytest.mark.parametrize(
    ("given", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(0, 0)], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, given, score):
    actual = values(
        classify_quality(texts(spark, ROWS[:5]), labels(spark, given)), "score"
    )
    assert [value for (value,) in actual] == pytest.approx([score] * 5)


def test_handles_empty_input(spark):
    assert document_statistics(texts(spark, [])).isEmpty()
    assert classify_quality(texts(spark, []), labels(spark, LABELS)).isEmpty()
