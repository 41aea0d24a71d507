"""Remove duplicate passages using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor from every window: the word n-gram with
the minimum hash. Identical windows select the same anchor, and adjacent windows usually share one, so only about
one position in twelve becomes a join key and no duplicate is missed. An anchor that occurs more than once is a seed.

All occurrences of a seed are extended together, word by word in both directions, rather than pairwise.
Extensions that still match at the full window length are duplicates, and overlapping duplicates are merged into
maximal spans. To handle skew, very frequent seeds are salted into buckets (`cells`) of bounded size, and only
each bucket's distinct extensions are compared across buckets.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    isnull,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    bounded_slices,
    to_list_array,
    map_batches,
    map_chunks,
    make_text_udf,
    iter_text_chunks,
)
from tillhouse.llm.rows import (
    ROW_KEY,
    with_representative_text,
    select_representatives,
    keyed_texts,
    restore_columns,
    with_row_key,
)
from tillhouse.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    merge_spans,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize

CELL_OCCURRENCES = 1024
_EXTENSION_BATCH_SIZE = 8192
_POSITION_MASK = (1 << 32) - 1

_SPANS_TYPE = "array<struct<start: long, end: long>>"


class _Lengths(NamedTuple):
    """Anchor and window lengths, in words."""

    anchor: int
    window: int


class _Anchors(NamedTuple):
    """Each anchor's hash and word offset, and the word span (`start` to `end`) of the windows that selected it."""

    hashes: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeats(
    docs: DataFrame,
    *,
    min_words: int = 50,
    anchor_words: int = 12,
    cell_occurrences: int = CELL_OCCURRENCES,
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that occurs more than once in the corpus.

    Adds `n_words` (the input word count), `n_removed`, and `repeats` (maximal duplicate spans, as word offsets).
    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and
    all occurrences are removed, including those within one text. The remaining text keeps its whitespace.

    Null and empty texts are unchanged and have zero words. Duplicate rows match each other and each produce an
    output row; ids may be null or duplicated. Empty input returns no rows. Existing columns with the three new
    names are replaced, and all others are preserved.
    """
    lengths = _Lengths(min(anchor_words, min_words), min_words)
    hashed_docs = keyed_texts(docs).withColumn("digest", unhex(md5("text")))
    schema = "doc_id long, fingerprint long, digest binary, n_words long, anchors array<long>"
    doc_anchors = materialize(
        map_chunks(hashed_docs, partial(_extract_anchors, lengths), schema).filter(
            col("n_words") >= min_words
        )
    )
    distinct_texts = select_representatives(doc_anchors, "digest", "n_words", "anchors")
    texts = materialize(
        distinct_texts.withColumn("serial", monotonically_increasing_id())
    )

    text_seeds = materialize(
        texts.select("serial", *ROW_KEY, "repeated").join(
            _find_seeds(texts, cell_occurrences), "serial"
        )
    )
    partial_repeats = _find_repeated_spans(
        with_representative_text(docs, text_seeds), lengths
    )
    spans = expr(
        "if(copies > 1, array(struct(0L AS start, n_words AS end)), spans)"
    ).alias("spans")
    spans_by_digest = (
        texts.join(partial_repeats, "serial", "left")
        .select("digest", spans)
        .filter("spans IS NOT NULL")
    )
    spans_by_row = lookup_join(
        doc_anchors.select(*ROW_KEY, "digest").distinct(),
        spans_by_digest,
        ["digest"],
        how="inner",
    )

    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        f"text string, n_words long, n_removed long, repeats {_SPANS_TYPE}",
    )
    docs_with_spans = lookup_join(
        with_row_key(docs), spans_by_row, ROW_KEY, match_nulls=True
    )
    cleaned = (
        docs_with_spans.withColumn("cut", remove_spans_udf("text", "spans"))
        .drop("text")
        .select("*", "cut.*")
    )
    return restore_columns(
        cleaned, docs, "doc_id", "text", "n_words", "n_removed", "repeats"
    )


def _find_seeds(texts: DataFrame, cell_occurrences: int) -> DataFrame:
    """Return each text's `seeds`: the index in its anchor array (`ordinal`) and the salt bucket count (`cells`)."""
    occurrences = texts.select(
        "serial", posexplode("anchors").alias("ordinal", "anchor")
    )
    duplicate_anchors = occurrences.groupBy("anchor").count().filter("count > 1")
    seed = struct("ordinal", ceil(col("count") / cell_occurrences).alias("cells"))
    seeds = lookup_join(occurrences, duplicate_anchors, ["anchor"], how="inner")
    return seeds.groupBy("serial").agg(collect_list(seed).alias("seeds"))


def _find_repeated_spans(text_seeds: DataFrame, lengths: _Lengths) -> DataFrame:
    """Return the `spans` in each text where a seed extends to a full-window match."""
    schema = "anchor long, cells long, serial long, start long, words_before long, text binary"
    contexts = map_batches(
        text_seeds.select("serial", "seeds", "text"),
        partial(_extract_seed_contexts, lengths),
        schema,
    )
    buckets = contexts.groupBy(
        "anchor", "cells", pmod(xxhash64("serial", "start"), "cells").alias("cell")
    ).agg(
        collect_list(struct("serial", "start", "words_before", "text")).alias(
            "occurrences"
        )
    )
    extended = map_batches(
        buckets,
        partial(_extend_seeds, lengths),
        "serial long, start long, end long, extension long",
    )
    is_confirmed = isnull("extension")
    extension_window = Window.partitionBy(
        "extension", when(is_confirmed, xxhash64("serial", "start"))
    )
    return (
        extended.withColumn("found", count("*").over(extension_window))
        .filter(is_confirmed | (col("found") > 1))
        .groupBy("serial")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )


def _winnow(words: TokenizedTexts, lengths: _Lengths) -> _Anchors:
    hashes = hash_ngrams(words.hashes(), lengths.anchor)
    # Pack the position into the low bits so that ties for the minimum hash resolve to the leftmost n-gram.
    min_hashes = (hashes & ~np.uint64(_POSITION_MASK)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = lengths.window - lengths.anchor + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    window_starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - lengths.window + 1, 0)
    )
    positions = (min_hashes[window_starts] & _POSITION_MASK).astype(np.int64)
    is_first = run_start_mask(positions)
    is_last = np.roll(is_first, -1)
    return _Anchors(
        hashes[positions[is_first]].view(np.int64),
        positions[is_first],
        window_starts[is_first],
        window_starts[is_last] + lengths.window,
    )


def _extract_anchors(lengths: _Lengths, piece: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(piece["text"])
    anchors = _winnow(words, lengths)
    anchors_per_text = to_list_array(
        anchors.hashes, np.diff(np.searchsorted(anchors.position, words.first))
    )
    return {name: piece[name] for name in (*ROW_KEY, "digest")} | {
        "n_words": words.counts,
        "anchors": anchors_per_text,
    }


def _extract_seed_contexts(
    lengths: _Lengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one row per seed occurrence, with the surrounding text needed to extend it."""
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        anchors = _winnow(words, lengths)
        seeds = chunk["seeds"].flatten()
        text_indices = pc.list_parent_indices(chunk["seeds"]).to_numpy()
        anchor_indices = (
            np.searchsorted(anchors.position, words.first)[text_indices]
            + seeds.field("ordinal").to_numpy()
        )
        for seed_slice in bounded_slices(
            np.ones(len(seeds), dtype=int), _EXTENSION_BATCH_SIZE
        ):
            hashes, position, start, end = (
                column[anchor_indices[seed_slice]] for column in anchors
            )
            yield {
                "anchor": hashes,
                "cells": seeds.field("cells")[seed_slice],
                "serial": chunk["serial"].take(text_indices[seed_slice]),
                "start": start - words.first[text_indices[seed_slice]],
                "words_before": position - start,
                "text": [
                    words.data[low:high]
                    for low, high in zip(words.starts[start], words.ends[end - 1])
                ],
            }


def _enumerate_extensions(
    words: TokenizedTexts, words_before: np.ndarray, lengths: _Lengths
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the occurrence index, start offset and hash of the added words for every full-window extension."""
    hashes = words.hashes()
    anchor_positions = words.first[:-1] + words_before
    extension_length = lengths.window - lengths.anchor
    steps = np.arange(extension_length + 1)

    def accumulate_hashes(offsets: np.ndarray) -> np.ndarray:
        positional_hashes = hashes.take(
            anchor_positions[:, None] + offsets, mode="clip"
        ) * (mix64(offsets) | 1)
        return np.cumulative_sum(positional_hashes, axis=1, include_initial=True)

    left_hashes = accumulate_hashes(-steps[1:])
    right_hashes = accumulate_hashes(lengths.anchor + steps[:-1])
    words_after = words.counts - words_before - lengths.anchor
    occurrence, left_length = np.nonzero(
        (steps <= words_before[:, None])
        & (extension_length - steps <= words_after[:, None])
    )
    context_hashes = (
        left_hashes[occurrence, left_length]
        + right_hashes[occurrence, extension_length - left_length]
    )
    return occurrence, words_before[occurrence] - left_length, context_hashes


def _extend_seeds(
    lengths: _Lengths, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit duplicate spans within buckets and, for multi-bucket seeds, each distinct window with its `extension` hash."""
    for batch in batches:
        for bucket_slice in bounded_slices(
            pc.list_value_length(batch["occurrences"]).to_numpy(), _EXTENSION_BATCH_SIZE
        ):
            buckets = batch[bucket_slice]
            text_ids, starts, words_before, texts = (
                buckets["occurrences"].flatten().flatten()
            )
            occurrence, offset, context_hashes = _enumerate_extensions(
                TokenizedTexts(texts), words_before.to_numpy(), lengths
            )
            bucket_indices = pc.list_parent_indices(buckets["occurrences"]).to_numpy()[
                occurrence
            ]
            extension_hashes = (
                context_hashes.view(np.int64)
                + buckets["anchor"].to_numpy()[bucket_indices]
            )
            window_starts = starts.to_numpy()[occurrence] + offset

            order = np.argsort(extension_hashes)
            is_first = run_start_mask(extension_hashes[order])
            duplicates = order[~(is_first & np.roll(is_first, -1))]
            packed_starts = (occurrence[duplicates] << 32) + window_starts[duplicates]
            merged_starts, merged_ends = merge_spans(
                packed_starts, packed_starts + lengths.window
            )
            yield {
                "serial": text_ids.take(merged_starts >> 32),
                "start": merged_starts & _POSITION_MASK,
                "end": merged_ends & _POSITION_MASK,
                "extension": pa.nulls(len(merged_starts), pa.int64()),
            }
            candidates = order[
                is_first & (buckets["cells"].to_numpy()[bucket_indices[order]] > 1)
            ]
            yield {
                "serial": text_ids.take(occurrence[candidates]),
                "start": window_starts[candidates],
                "end": window_starts[candidates] + lengths.window,
                "extension": extension_hashes[candidates],
            }


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = TokenizedTexts(texts)
    base_offsets = words.first[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = merge_spans(
        *(base_offsets + bound.to_numpy() for bound in spans.flatten().flatten())
    )
    text_indices = np.searchsorted(words.first, starts, side="right") - 1

    # Remove each span together with its trailing whitespace.
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    word_starts = np.append(words.starts, len(words.data))
    spans_by_text = np.split(
        np.column_stack([starts, ends]), np.flatnonzero(np.diff(text_indices)) + 1
    )
    for text_index, text_spans in zip(
        text_indices[run_start_mask(text_indices)], spans_by_text
    ):
        bounds = [
            0,
            *(word_starts[text_spans.ravel()] - words.text_starts[text_index]),
            None,
        ]
        cleaned_texts[text_index] = b"".join(
            cleaned_texts[text_index][low:high]
            for low, high in zip(bounds[0::2], bounds[1::2])
        )

    relative_spans = pa.StructArray.from_arrays(
        [starts - words.first[text_indices], ends - words.first[text_indices]],
        ["start", "end"],
    )
    return {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "repeats": to_list_array(
            relative_spans, np.bincount(text_indices, minlength=len(texts))
        ),
    }
