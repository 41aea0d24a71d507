"""Identify a text's language by cross-parsing it against labelled reference text for each language.

A text is split greedily into the longest phrases that occur in a language's reference text. Encoding a phrase
costs the logarithm of the reference's length, which makes references of different lengths comparable. The
language with the lowest encoding cost is selected. Prediction runs in a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import Columns, configure_small_buffers, make_text_udf
from tillhouse.llm.cross_parsing import (
    PASSAGE_SEPARATOR,
    SuffixAutomaton,
    build_automaton_edges,
    normalize_texts,
    pack_lanes,
)
from tillhouse.llm.rows import restore_columns, stash_columns
from tillhouse.operators.frames import create_literal_df

UNDETERMINED = "und"

_PASSAGE_CHARACTERS = 200
_CHUNK_BYTES = 6 << 20

# Softmax temperature. Phrases are far from independent, so it takes this many bits, rather than one, to double the odds.
_BITS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per trained language, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's lowest-cost language, scored against the others and a one-phrase-per-byte baseline."""
        normalized = normalize_texts(texts)
        automata = list(self.automata.values())
        lanes, text_indices = pack_lanes(normalized)
        bits = [
            np.bincount(text_indices, automaton.bits(lanes), len(normalized))
            for automaton in automata
        ]
        best_indices = np.argmin(bits, axis=0)
        baseline_bits = [
            automata[index].phrase_bits * len(text)
            for index, text in zip(best_indices, normalized)
        ]
        candidate_bits = np.array([*bits, baseline_bits])
        odds = np.exp2(
            (candidate_bits.min(axis=0) - candidate_bits) / _BITS_PER_DOUBLING
        )
        languages = pa.array(list(self.automata))
        return {
            "lang_pred": languages.take(best_indices),
            "score": odds[:-1].max(axis=0) / odds.sum(axis=0),
        }


def fit_language_model(
    labelled_df: DataFrame, *, passages: int = 700, max_languages: int = 200
) -> LanguageModel:
    """Build a reference automaton for each `lang` from a sample of its `text` values.

    The sample is bounded: each of the `max_languages` most frequent languages contributes up to `passages`
    distinct 200-character passages, hash-sampled from any position in roughly as many texts. Rows are ignored
    if their label is null or `und` or their text has no letters. Duplicate texts count once.
    """
    configure_small_buffers(labelled_df.sparkSession)
    valid_df = labelled_df.select("lang", "text").filter(
        (col("lang") != UNDETERMINED) & _has_letter("text")
    )
    counts_df = valid_df.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    top_languages = (
        counts_df.orderBy(desc("texts"), "lang").limit(max_languages).collect()
    )
    strides = (
        {"lang": lang, "spacing": max(1, count // passages)}
        for lang, count in top_languages
    )
    sample_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    sample_df = (
        valid_df.join(
            broadcast(
                create_literal_df(
                    labelled_df.sparkSession, strides, "lang string, spacing long"
                )
            ),
            "lang",
        )
        .filter(pmod(xxhash64("text"), "spacing") == 0)
        .select("lang", explode(_split_passages("text")).alias("passage"))
        .filter(_has_letter("passage"))
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= passages)
    )
    automata_df = sample_df.groupBy("lang").applyInArrow(
        _build_automaton, "lang string, edges binary, reference_bytes long"
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton(
                np.frombuffer(edges, dtype=np.int32).reshape(-1, 3), reference_bytes
            )
            for lang, edges, reference_bytes in sorted(automata_df.collect())
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based solely on each document's full `text`.

    Null texts and texts with no letters get `und` and 0, as does every text if the model is empty. Ties are
    broken by language name, ascending. Text in an unknown script scores near 0. Duplicate rows are preserved,
    and empty input returns no rows. Existing `lang_pred` and `score` columns are overwritten; others are kept.
    """
    return restore_columns(_predict_languages(docs, model), docs, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.05
) -> DataFrame:
    """Return the documents that score at least `min_score` in a trained language, with all columns unchanged.

    Drops null texts, texts with no letters and texts that match no language, but keeps short texts that are
    ambiguous between languages. An empty model drops only texts with no letters.
    """
    valid_df = docs.filter(_has_letter("text"))
    if not model.automata:
        return valid_df
    return restore_columns(
        _predict_languages(valid_df, model).filter(col("score") >= min_score), docs
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    prediction = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model.automata:
        predict_udf = make_text_udf(
            docs.sparkSession,
            model.predict,
            "lang_pred string, score double",
            _CHUNK_BYTES,
        )
        prediction = when(
            _has_letter("text"), predict_udf(make_valid_utf8("text"))
        ).otherwise(prediction)
    return stash_columns(docs, verdict=prediction).select("*", "verdict.*")


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _split_passages(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0)


def _build_automaton(sample: pa.Table) -> pa.Table:
    reference = PASSAGE_SEPARATOR.join(
        normalize_texts(sample.sort_by("place")["passage"])
    )
    edges = build_automaton_edges(reference).tobytes()
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "edges": [edges],
            "reference_bytes": [len(reference)],
        }
    )
