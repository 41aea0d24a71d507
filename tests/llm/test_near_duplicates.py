"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    BLANK_TEXTS,
    ascii_lower,
    preserves_conflicting_columns,
    prose,
    replace_words,
    texts,
    with_conflicting_columns,
    words_of,
)
from tillhouse.llm import near_duplicates
from tillhouse.llm.minhash import minhash_signatures
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    group_near_duplicates,
    remove_near_duplicates,
)

LONG_TEXT = prose(3, 50_000)
EDGE_CASE_ROWS = [
    *[(5, "Two  WORDS")] * 2,
    (6, "two\nwords"),
    (None, "two words"),
    (7, "two words more"),
    (7, "É"),
    (8, "é"),
    (None, "alone"),
    (-1, LONG_TEXT),
    (-2, replace_words(LONG_TEXT, 7)),
    *enumerate(BLANK_TEXTS * 2, 20),
]


def brute_force_near_duplicates(rows, length):
    shingle_sets = []
    for _, text in rows:
        words = words_of(ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[i : i + length])
                for i in range(max(len(words) - length + 1, min(len(words), 1)))
            }
        )
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            groups[a] != groups[b]
            and overlap
            and 100 * overlap
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (
                key
                for (key, _), other in zip(rows, groups)
                if other == group and key is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def assert_matches_brute_force(docs, rows, length=4):
    actual = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=length)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_near_duplicates(rows, length)
    )


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_minhash_estimates_jaccard_similarity_for_any_set_size(size):
    rng, match_rates = np.random.default_rng(size), []
    for _ in range(100):
        shingles = rng.integers(1 << 64, size=size, dtype=np.uint64)
        left_sig, right_sig = minhash_signatures(
            [np.sort(shingles[size // 5 :]), np.sort(shingles[: -size // 5])], 192
        )
        assert set(left_sig) <= set(shingles[size // 5 :])
        match_rates.append(np.mean(left_sig == right_sig))
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.02)


def test_groups_transitive_chains_adjacent_clusters_and_threshold_pairs(spark):
    rng = Random(0)
    base = prose(1, 103)
    other = prose(2, 103)
    chain = [
        " ".join(prose(4, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    at_threshold = [other, " ".join(other.split()[:83]), " ".join(other.split()[21:])]
    adjacent_base = replace_words(base, 10, 30, 50, 70, by="y")
    adjacent_clusters = [
        replace_words(text, pos)
        for text in (base, adjacent_base)
        for pos in range(0, 99, 3)
    ]
    near_threshold = [
        replace_words(prose(5, 103), *rng.sample(range(0, 100, 8), rng.randint(2, 5)))
        for _ in range(80)
    ]
    contents = chain + at_threshold + adjacent_clusters + near_threshold
    rows = list(zip(rng.sample(range(10_000), len(contents)), contents))
    assert_matches_brute_force(texts(spark, rows).repartition(3), rows)


def test_comparison_count_is_linear_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    base, passage = prose(1, 200), prose(2, 100)
    rows = [
        (doc_id, replace_words(base, doc_id % 200, by=f"v{doc_id}"))
        for doc_id in range(300)
    ]
    rows += [(doc_id, f"{passage} {prose(doc_id, 18)}") for doc_id in range(300, 600)]
    rows += [(doc_id, base) for doc_id in range(600, 900)]
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(edges, *args):
        comparison_counts.append(edges.count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    group_sizes = Counter(
        row.component_id for row in group_near_duplicates(texts(spark, rows)).collect()
    )
    assert group_sizes == {0: 600} | dict.fromkeys(range(300, 600), 1)
    assert sum(comparison_counts) < 2 * len(rows)


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(
        with_conflicting_columns(texts(spark, EDGE_CASE_ROWS), "kept", "node"),
        EDGE_CASE_ROWS,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = remove_near_duplicates(
        with_conflicting_columns(texts(spark, EDGE_CASE_ROWS))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [5, 7, 7, 8, None, -2, *range(20, 26)]
    )
    assert preserves_conflicting_columns(deduplicated)


def test_handles_empty_input(spark):
    assert group_near_duplicates(texts(spark, [])).isEmpty()
