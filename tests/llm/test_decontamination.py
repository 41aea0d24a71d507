"""Test index-based phrase and proximity matching against a brute-force scan."""

import re
from collections import Counter
from random import Random

import pytest

from tests.builders import create_df, values
from tests.llm.corpora import (
    BLANK_TEXTS,
    ascii_lower,
    preserves_conflicting_columns,
    prose,
    texts,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import detect_contamination, remove_contaminated
from tillhouse.llm.positional_index import build_positional_index, find_passages

BENCHMARK_TEXT = prose(1, 14)
EDGE_CASE_ITEMS = [
    (9, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (2, "Émile's DOG"),
    (None, "nameless item"),
    *enumerate(BLANK_TEXTS, 20),
]
EDGE_CASE_ROWS = [
    (1, f"Before: {BENCHMARK_TEXT.upper().replace(' ', ', ')}!"),
    (1, " ".join(BENCHMARK_TEXT.split()[:9])),
    (2, " ".join(BENCHMARK_TEXT.split()[9:])),
    (3, "Émile s dog; émile's dog"),
    (3, "Émile s dog; émile's dog"),
    (None, "a nameless_item"),
    (None, "harmless"),
    (4, f"{prose(2, 100_000)} {BENCHMARK_TEXT}"),
    *enumerate(BLANK_TEXTS, 10),
]


def items(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, benchmark, window, slack):
    words = terms(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_terms in (
        (item_id, terms(item_text)) for item_id, item_text in benchmark
    ):
        for phrase in filter(
            None,
            (
                item_terms[i : i + window]
                for i in range(max(len(item_terms) - window + 1, 1))
            ),
        ):
            for start in (
                start for start, word in enumerate(words) if word == phrase[0]
            ):
                lookahead = enumerate(words[start : start + len(phrase) + slack], start)
                positions = [
                    next((pos for pos, word in lookahead if word == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


def assert_matches_brute_force(docs, rows, benchmark, window, slack):
    actual = detect_contamination(
        docs, items(docs.sparkSession, benchmark), window=window, slack=slack
    ).collect()
    expected = Counter(
        (doc_id, *brute_force_contamination(text, benchmark, window, slack))
        for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
        )
        == expected
    )
    assert len({row.n_hit for row in actual}) > 2


@pytest.mark.parametrize("slack", [0, 2])
def test_matches_brute_force_on_small_skewed_vocabulary(spark, slack):
    rng = Random(slack)

    def make_text(min_words, max_words):
        return " ".join(
            rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(min_words, max_words))
        )

    rows = [(n, make_text(0, 40)) for n in range(300)]
    benchmark = [(n, make_text(3, 9)) for n in range(12)]
    assert_matches_brute_force(
        texts(spark, rows).repartition(3), rows, benchmark, 5, slack
    )


def test_matches_brute_force_on_edge_cases(spark):
    assert_matches_brute_force(
        with_conflicting_columns(texts(spark, EDGE_CASE_ROWS), "n_words"),
        EDGE_CASE_ROWS,
        EDGE_CASE_ITEMS,
        10,
        0,
    )


def test_removal_keeps_clean_rows_that_share_a_contaminated_id(spark):
    clean_rows = remove_contaminated(
        with_conflicting_columns(texts(spark, EDGE_CASE_ROWS)),
        items(spark, EDGE_CASE_ITEMS),
    ).collect()
    assert Counter(row[:2] for row in clean_rows) == Counter(
        row
        for row in EDGE_CASE_ROWS
        if not brute_force_contamination(row[1], EDGE_CASE_ITEMS, 10, 0)[1]
    )
    assert preserves_conflicting_columns(clean_rows)


def test_persisted_index_supports_multi_block_benchmark(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 30)) for doc_id in range(20)]
    build_positional_index(texts(spark, rows), str(tmp_path / "index"))
    matches_df = find_passages(
        spark.read.parquet(str(tmp_path / "index")),
        items(spark, rows),
        window=10,
        block_bytes=2000,
    )
    assert values(matches_df, "doc_id", "item_id", "start", "end") == [
        (doc_id, str(doc_id), 0, 30) for doc_id in range(20)
    ]


def test_handles_empty_inputs(spark):
    assert detect_contamination(
        texts(spark, []), items(spark, EDGE_CASE_ITEMS)
    ).isEmpty()
    assert values(
        detect_contamination(texts(spark, [(1, "word")]), items(spark, []))
    ) == [(1, 1, [], 0, [])]
    assert values(
        detect_contamination(texts(spark, [(1, None)]), items(spark, EDGE_CASE_ITEMS))
    ) == [(1, 0, [], 0, [])]
