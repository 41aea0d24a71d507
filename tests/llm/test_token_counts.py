"""Test that token counts match the tokenizer libraries and that cached counts are reused."""

import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import values
from tests.llm.corpora import BLANK_TEXTS, prose, texts, with_conflicting_columns
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabularies import Vocabulary

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *"   \n\t\x85\xa0\u2003\u3000aé語😀1.'\0",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<s>",
]


@cache
def library_count(file):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    if file.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def own_count(file):
    return Vocabulary.read(file).counter()


@pytest.mark.parametrize("file", [BYTE_LEVEL, WORD_ENDS, PIECES])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer(file, samples):
    assert own_count(file)(pa.array(samples)).tolist() == list(
        map(library_count(file), samples)
    )


def test_counts_edge_case_rows_and_caches_each_distinct_text_once(spark, tmp_path):
    rows = [
        (1, "é語"),
        (1, "é語"),
        (1, "other"),
        (None, "other"),
        (2, prose(1, 50_000)),
        *enumerate(BLANK_TEXTS),
    ]
    rows += [(doc_id, "one of many copies") for doc_id in range(10, 1000)]
    docs = with_conflicting_columns(texts(spark, rows).repartition(3), "n_tokens")
    actual = count_tokens(docs, Vocabulary.read(BYTE_LEVEL), str(tmp_path)).collect()
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            library_count(BYTE_LEVEL)(text or ""),
            False,
        )
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text in rows}
    )


def test_cache_hit_requires_same_content_and_tokenizer(spark, tmp_path):
    def count_and_get_hits(file, *contents):
        docs = texts(spark, enumerate(contents))
        counts_df = count_tokens(
            docs, Vocabulary.read(file), str(tmp_path), normalise=trim
        )
        expected = [library_count(file)(text.strip()) for text in contents]
        _, _, counts, cache_hits = zip(*values(counts_df))
        assert list(counts) == expected
        return cache_hits

    assert count_and_get_hits(BYTE_LEVEL, "first text") == (False,)
    assert count_and_get_hits(BYTE_LEVEL, "  first text", "a second text") == (
        True,
        False,
    )
    assert count_and_get_hits(BYTE_LEVEL, "a second text") == (True,)
    assert count_and_get_hits(
        BYTE_LEVEL, "first text", "a second text", "a rare miss"
    ) == (True, True, False)
    assert count_and_get_hits(PIECES, "first text") == (False,)
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_handles_empty_input(spark, tmp_path):
    assert count_tokens(
        texts(spark, []), Vocabulary.read(BYTE_LEVEL), str(tmp_path)
    ).isEmpty()


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.read("README.md")
