"""Test repeated-passage removal against a brute-force n-gram count."""

from collections import Counter
from random import Random

import pytest

from tests.builders import values
from tests.llm.corpora import (
    BLANK_TEXTS,
    preserves_conflicting_columns,
    prose,
    replace_words,
    texts,
    with_conflicting_columns,
    words_of,
)
from tillhouse.llm.repeats import remove_repeats
from tillhouse.operators.scratch import materialize


def brute_force_remove_repeats(rows, length):
    words_by_doc = [words_of(text) for _, text in rows]
    ngrams_by_doc = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(docs, rows, length, **options):
    actual = remove_repeats(docs, min_words=length, **options).collect()
    normalised = (
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in actual
    )
    assert Counter(normalised) == Counter(brute_force_remove_repeats(rows, length))
    assert all(
        row.n_removed == sum(end - start for start, end in row.repeats)
        for row in actual
    )
    return actual


@pytest.mark.parametrize(
    ("length", "anchor_words", "cell_occurrences"),
    [(9, 3, 1024), (9, 3, 4), (8, 12, 2)],
)
def test_three_word_vocabulary_where_every_anchor_is_a_seed(
    spark, length, anchor_words, cell_occurrences
):
    rng = Random(cell_occurrences)
    rows = [
        (doc_id, " ".join(rng.choices("abc", [3, 2, 1], k=rng.randint(0, 60))))
        for doc_id in range(100)
    ]
    options = {"anchor_words": anchor_words, "cell_occurrences": cell_occurrences}
    actual = assert_matches_brute_force(
        texts(spark, rows).repartition(3), rows, length, **options
    )
    assert any(0 < row.n_removed < row.n_words for row in actual)


def test_frequent_short_passage_does_not_mask_enclosing_repeat(spark):
    passage = prose(0, 34)
    rows = [
        (doc_id, f"{prose(doc_id, 20)} l{doc_id} {passage} r{doc_id % 2990}")
        for doc_id in range(1, 3001)
    ]
    actual = assert_matches_brute_force(
        texts(spark, rows).repartition(4), rows, 35, cell_occurrences=100
    )
    assert Counter(row.n_removed for row in actual) == {0: 2980, 35: 20}


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 50_000)
    repeated_passage = prose(2, 40)
    rows = [
        *[(1, prose(3, 35))] * 2,
        *[(2, prose(4, 34))] * 2,
        (3, f"{repeated_passage} between {repeated_passage}"),
        (3, prose(5, 40)),
        (4, prose(5, 40).upper()),
        (None, "again " * 36),
        (None, "once " * 35),
        (5, long_text),
        (6, replace_words(long_text, *range(0, 49_000, 30))[-9000:]),
        *enumerate(BLANK_TEXTS, 10),
    ]
    actual = assert_matches_brute_force(
        with_conflicting_columns(texts(spark, rows), "n_words", "repeats"), rows, 35
    )
    assert preserves_conflicting_columns(actual)
    assert {row.text for row in actual if row.n_words == 0} == set(BLANK_TEXTS)


def test_preserves_remaining_whitespace_and_shuffles_text_once(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cleaned_df = remove_repeats(
        materialize(texts(spark, [(1, " é\n\na b\tc  y\tz"), (2, "x a b c ")])),
        min_words=3,
    )
    assert values(cleaned_df) == [
        (1, " é\n\ny\tz", 6, 3, [(1, 4)]),
        (2, "x ", 4, 3, [(1, 4)]),
    ]
    cleaned_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_handles_empty_input(spark):
    assert remove_repeats(texts(spark, [])).isEmpty()
