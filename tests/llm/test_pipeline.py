"""Test the pipeline end to end with injected bad documents, and each stage on empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.llm.corpora import (
    SYLLABLES,
    BLANK_TEXTS,
    preserves_conflicting_columns,
    prose,
    replace_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = prose(-1, 20)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_filters_bad_documents_then_mixes_and_shards_clean_ones(spark, folder):
    languages = enumerate(list(SYLLABLES) * 23)
    clean_rows = [
        (n, prose(n + 2, 100, lang), lang, "a" if n < 35 else None, None)
        for n, lang in languages
    ]
    clean_rows.append((None, prose(100, 100), None, None, None))
    duplicates = [clean_rows[0][1], replace_words(clean_rows[3][1], 50)]
    contaminated = f"{prose(200, 30_000)} {BENCHMARK_TEXT}"
    bad_texts = [*BLANK_TEXTS, "1 2 3", "語言模型 " * 50, *duplicates, contaminated]
    rows = [
        *clean_rows,
        clean_rows[1],
        *((doc_id, text, None, "a", 0) for doc_id, text in enumerate(bad_texts, 100)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "score", "kept", "copies", "slot"
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    actual = corpus_pipeline.run(spark, folder).collect()
    assert {row[:5] for row in actual} <= set(
        clean_rows
    ) and preserves_conflicting_columns(actual)
    assert Counter(row.source for row in actual) == {"a": 50, None: 20}
    assert {row.doc_id for row in actual} >= set(range(35))
    for shard, row_count in Counter(row.shard for row in actual).items():
        assert 0 <= shard < 40 and sorted(
            row.slot for row in actual if row.shard == shard
        ) == list(range(row_count))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    docs = create_df(spark, [], DOCUMENT_SCHEMA)
    result = stage(spark, docs, folder)
    assert result.isEmpty()
    assert result.dtypes == docs.dtypes + (
        [("shard", "int"), ("slot", "bigint")] if name == "sharding" else []
    )
