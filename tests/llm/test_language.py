"""Test cross-parsing against naive substring search, and language ID on held-out and edge-case rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, values
from tests.llm.corpora import (
    SYLLABLES,
    BLANK_TEXTS,
    preserves_conflicting_columns,
    prose,
    texts,
    with_conflicting_columns,
)
from tillhouse.llm.cross_parsing import (
    LANE_BYTES,
    SuffixAutomaton,
    build_automaton_edges,
    pack_lanes,
)
from tillhouse.llm.language import (
    identify_languages,
    filter_by_language_score,
    fit_language_model,
)

LABELLED_SCHEMA = "lang string, text string"
UNKNOWN_SCRIPT = "語言模型的訓練資料 " * 20


def greedy_phrases(text, reference):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(
    st.text("abc ", min_size=1, max_size=80),
    st.lists(st.text("abcd ", min_size=1, max_size=60), min_size=1),
)
def test_phrase_counts_equal_greedy_longest_match(reference, samples):
    reference, samples = reference.encode(), [text.encode() * 7 for text in samples]
    lanes = [
        text[start : start + LANE_BYTES]
        for text in samples
        for start in range(0, len(text), LANE_BYTES)
    ]
    phrase_counts = SuffixAutomaton(
        build_automaton_edges(reference), len(reference)
    ).phrases(pack_lanes(samples)[0])
    assert phrase_counts.tolist() == [greedy_phrases(lane, reference) for lane in lanes]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, prose(seed, 60, lang))
        for lang, count in zip(SYLLABLES, (900, 30, 3))
        for seed in range(count)
    ]
    invalid_rows = [
        (None, "no label"),
        ("und", "no language"),
        ("digits", "123"),
        ("nothing", None),
    ]
    return fit_language_model(
        create_df(spark, rows + invalid_rows + rows[:1] * 500, LABELLED_SCHEMA),
        passages=50,
    )


def test_references_are_size_bounded_and_exclude_invalid_rows(model):
    assert list(model.automata) == sorted(SYLLABLES)
    assert 25 * 200 < model.automata["ka"].reference_bytes <= 50 * 203


def test_classifies_held_out_and_edge_case_rows(spark, model):
    held_out = [
        (lang, prose(seed, 5, lang).title())
        for lang in SYLLABLES
        for seed in range(5000, 5050)
    ]
    dominant_suffix_row = ("öl", prose(1, 5000) + prose(2, 60_000, "öl"))
    rows = [
        *held_out,
        held_out[0],
        dominant_suffix_row,
        *(("und", text) for text in (*BLANK_TEXTS, "12 ½ — 😀")),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, "expected string, text string"),
        "score",
        "lang",
        "LANG_PRED",
    )
    predictions = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in rows]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    assert preserves_conflicting_columns(predictions)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = texts(
        spark,
        [(None, prose(1, 30)), (1, "Ka."), (2, UNKNOWN_SCRIPT), (3, "404"), (4, None)],
    )
    assert values(filter_by_language_score(docs, model), "doc_id") == [(None,), (1,)]
    assert filter_by_language_score(docs.limit(0), model).isEmpty()


def test_phrase_cost_does_not_favour_low_resource_languages(spark):
    imbalanced_model = fit_language_model(
        create_df(
            spark,
            [("ka", prose(1, 5000)), ("tiny", "A."), ("small", "kato mine")],
            LABELLED_SCHEMA,
        )
    )
    predictions_df = identify_languages(
        texts(spark, [(seed, prose(seed, 8)) for seed in range(2, 50)]),
        imbalanced_model,
    )
    assert set(values(predictions_df, "lang_pred")) == {("ka",)}


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        create_df(spark, [("b", prose(1, 50)), ("a", prose(1, 50))], LABELLED_SCHEMA)
    )
    (prediction,) = identify_languages(
        texts(spark, [(1, prose(1, 20))]), tied_model
    ).collect()
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    docs = texts(spark, [(1, "word"), (2, "1")])
    assert (
        values(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert values(filter_by_language_score(docs, empty_model)) == [(1, "word")]
