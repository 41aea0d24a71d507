"""Test the built-in corpus queries on the sample tables."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_matches_sql
from tillhouse.definitions import get_standalone_sql
from tillhouse.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def joined(spark, folder):
    """Return a helper that runs a query, checks its leading columns and joins the result 1:1 to a source table."""

    def run_and_join(query, table, expected_schema):
        result_df = query(spark, folder)
        source_pdf = pd.read_parquet(f"{folder}/{table}.parquet")
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(expected_schema)
        joined_pdf = result_df.toPandas().merge(
            source_pdf,
            on=source_pdf.columns[0],
            validate="1:1",
            suffixes=("", "_given"),
        )
        assert len(joined_pdf) == len(source_pdf)
        return joined_pdf

    return run_and_join


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_duplicate_groups,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), get_standalone_sql(query.__name__), folder)


def test_document_shards_are_balanced(joined):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    actual = joined(queries.document_shards, "documents", schema)
    assert actual.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in actual.text
    ]
    sizes = actual.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(40))
    assert (sizes - sizes.mean()).abs().max() <= 0.02 * sizes.mean() + actual[
        "size"
    ].max()


def test_quality_recall_on_held_out_labels(joined, folder):
    actual = joined(
        queries.quality_scores,
        "documents",
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in actual.doc_id
    ]
    labelled = actual[actual.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    assert (
        (labelled.predicted == labelled.quality).groupby(labelled.quality).mean() >= 0.9
    ).tolist() == [True, True]


def test_language_detection_accuracy_on_held_out_documents(joined):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    actual = joined(queries.document_languages, "documents", schema)
    assert (actual.lang_pred == actual.lang)[actual.held_out].mean() >= 0.98


def min_target_deviation(sizes, target):
    """Return the smallest deviation from the target achievable with full epochs plus one subset of documents."""
    subset_sums = 1
    for size in sizes:
        subset_sums |= subset_sums << size
    return min(
        abs(total - round(target) % sum(sizes))
        for total, bit in enumerate(f"{subset_sums:b}"[::-1])
        if bit == "1"
    )


def test_source_mix_minimises_deviation_from_each_target(joined):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual = joined(queries.source_mix, "documents", schema)
    by_source = actual.groupby("source")
    for (_, target), group in actual.groupby(["source", "target"]):
        assert abs(group.taken.sum() - round(target)) == min_target_deviation(
            group["size"].tolist(), target
        )
    assert by_source.target.first().sum() == pytest.approx(actual["size"].sum())
    assert (actual.taken <= 3 * actual["size"]).all()


def test_page_texts_extracts_article_element(joined):
    actual = joined(
        queries.page_texts,
        "pages",
        "page_id bigint, url string, text string, n_chars bigint",
    )
    articles = actual.html.str.extract("(?s)<article>(.*)</article>")[0].str.replace(
        "<[^>]*>", " ", regex=True
    )
    decoded = articles.str.replace("&quot;", '"').str.replace("&amp;", "&")
    assert actual.text.str.split().tolist() == decoded.str.split().tolist()
    assert actual.n_chars.tolist() == actual.text.str.len().tolist()


def test_token_counts_are_bounded_and_flagged_over_limit(joined):
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    actual = joined(queries.document_tokens, "documents", schema)
    assert actual.n_tokens.between(1, actual.n_bytes).all()
    assert actual.over_limit.tolist() == (actual.n_tokens > 1024).tolist()


def test_nearest_vectors_recall(spark, folder):
    embeddings_pdf = pd.read_parquet(f"{folder}/embeddings.parquet")
    ids = embeddings_pdf.vec_id.to_numpy()
    vectors = np.stack(embeddings_pdf.embedding).astype(float)
    expected = set()
    for row in np.flatnonzero(ids % 20 == 0):
        ranking = np.argsort(-(vectors @ vectors[row]))
        expected |= {(ids[row], vec_id) for vec_id in ids[ranking[ranking != row][:20]]}
    actual = queries.nearest_vectors(spark, folder).collect()
    assert set(Counter(row.query_id for row in actual).values()) == {20}
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.99 * len(
        expected
    )
