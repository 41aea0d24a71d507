"""A positional inverted index over a corpus, with phrase search.

As in a search engine, the index is partitioned by document: each row is a segment with the terms and posting
lists of a few megabytes of text. A frequent word therefore has many short lists instead of one unbounded list,
and neither indexing nor searching needs a shuffle. The index is built once and serves any number of searches.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Terms are
stored verbatim rather than hashed, so hash collisions cannot cause false matches.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    bounded_slices,
    to_list_array,
    map_batches,
    map_chunks,
)
from tillhouse.llm.rows import keyed_texts
from tillhouse.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    distinct,
    merge_spans,
    concat_ranges,
)
from tillhouse.operators.scratch import create_scratch_folder

_SEGMENT_BYTES = 6 << 20
_SEGMENT_SCHEMA = (
    "documents array<struct<doc_id long, fingerprint long, n_words long>>,"
    " terms array<binary>, frequencies array<int>, postings binary"
)
# Each segment is several megabytes, so the writer must check the row group size after every row.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Items are sent to the executors in blocks of about this size, one block per index scan.
ITEM_BLOCK_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 1 << 19

_MATCH_SCHEMA = "segment long, number int, doc_id long, fingerprint long, item_id string, start long, end long"

# A term id or item index is packed with a position into a single integer sort key.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def build_positional_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Index every word in `docs`, write the index to a new `folder` (a scratch folder by default), and return it."""
    spark = docs.sparkSession
    folder = folder or f"{create_scratch_folder(spark)}/index"
    segments = map_chunks(
        keyed_texts(docs), _build_segment, _SEGMENT_SCHEMA, _SEGMENT_BYTES
    )
    index = segments.withColumn("segment", monotonically_increasing_id())
    index.write.options(**_PARQUET_WRITE_OPTIONS).parquet(folder)
    return spark.read.schema(index.schema).parquet(folder)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's `segment`, position within it (`number`), `doc_id`, `fingerprint` and `n_words`."""
    exploded = index.select(
        "segment", posexplode("documents").alias("number", "document")
    )
    return exploded.select("segment", "number", "document.*")


def find_passages(
    index: DataFrame,
    items: DataFrame,
    *,
    window: int,
    slack: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find `items` (item_id, text), returning the document, `item_id` as a string, and word offsets `start` and `end`.

    Each run of `window` consecutive words in an item is a phrase; a shorter item is a single phrase. A phrase matches
    where its words occur in order with at most `slack` intervening words in total. Overlapping matches of the
    same item are usually merged. Items with no words match nothing, and duplicate items are searched once.
    """
    spark = index.sparkSession
    folder = create_scratch_folder(index.sparkSession)
    distinct_items = items.select(col("item_id").cast("string"), "text").distinct()
    num_blocks = (
        distinct_items.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 0
    ) // block_bytes + 1
    for block in range(num_blocks):
        phrases = _Phrases.of(
            distinct_items.filter(
                pmod(xxhash64("item_id", "text"), num_blocks) == block
            ).toArrow(),
            window,
        )
        map_batches(
            index, partial(_search_segments, phrases, slack), _MATCH_SCHEMA
        ).write.mode("append").parquet(folder)
    return spark.read.schema(_MATCH_SCHEMA).parquet(folder)


def _build_segment(piece: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(piece["text"], ALPHANUMERIC, lower=True)
    encoded = words.spellings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions_by_term = np.sort(
        (term_ids << _POSITION_BITS) | np.arange(len(term_ids))
    ).astype("<u4")
    documents = piece.select(["doc_id", "fingerprint"]).append_column(
        "n_words", pa.array(words.counts)
    )
    return {
        "documents": to_list_array(documents.to_struct_array(), [len(documents)]),
        "terms": to_list_array(encoded.dictionary, [len(encoded.dictionary)]),
        "frequencies": to_list_array(np.bincount(term_ids), [len(encoded.dictionary)]),
        "postings": [positions_by_term.tobytes()],
    }


@dataclass(frozen=True)
class _Phrases:
    """The phrases of a block of items, as one matrix per phrase length. Each row is an item index, then term ids."""

    item_ids: pa.Array
    terms: pa.Array
    by_length: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        encoded = words.spellings().dictionary_encode()
        by_length = defaultdict(list)
        for item_index, term_ids in enumerate(
            np.split(encoded.indices.to_numpy(), words.first[1:-1])
        ):
            if length := min(window, len(term_ids)):
                by_length[length].append(
                    np.insert(
                        sliding_window_view(term_ids, length), 0, item_index, axis=1
                    )
                )
        matrices = [
            np.unique(np.concatenate(rows), axis=0) for rows in by_length.values()
        ]
        return cls(items["item_id"].combine_chunks(), encoded.dictionary, matrices)


class _Segment:
    """The posting lists of one row of the index."""

    def __init__(self, row: pa.StructScalar):
        self.documents = row["documents"].values
        self.terms = row["terms"].values
        self.first_words = np.concatenate(
            [[0], np.cumsum(self.documents.field("n_words"))]
        )
        self._frequencies = row["frequencies"].values.to_numpy().astype(np.int64)
        self._list_starts = np.cumsum(self._frequencies) - self._frequencies
        term_keys = np.repeat(
            np.arange(len(self.terms)) << _POSITION_BITS, self._frequencies
        )
        positions = np.frombuffer(row["postings"].as_buffer(), dtype="<u4")
        self._postings = np.append(
            term_keys | positions, len(self.terms) << _POSITION_BITS
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_words, positions, side="right") - 1

    def matches(
        self, phrases: np.ndarray, slack: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match's row index in `phrases`, start position and end position, in bounded batches."""
        for batch_slice in bounded_slices(
            self._frequencies[phrases].min(axis=1) * (slack + 1), _CANDIDATE_BATCH_SIZE
        ):
            phrase_ids, starts = self._intersect(phrases[batch_slice], slack)
            phrase_ids += batch_slice.start
            last_positions = starts
            for term_ids in phrases.T[1:]:
                last_positions = self._next_posting(
                    term_ids[phrase_ids], np.minimum(last_positions + 1, _POSITION_MASK)
                )
            is_match = (last_positions - starts < phrases.shape[1] + slack) & (
                self.document_at(starts) == self.document_at(last_positions)
            )
            yield phrase_ids[is_match], starts[is_match], last_positions[is_match] + 1

    def _intersect(
        self, phrases: np.ndarray, slack: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting posting lists shifted back by each term's offset, rarest term first."""
        rarest_offsets, *other_offsets = np.argsort(
            self._frequencies[phrases], axis=1
        ).T
        term_ids = phrases[np.arange(len(phrases)), rarest_offsets]
        phrase_ids = np.repeat(np.arange(len(phrases)), self._frequencies[term_ids])
        positions = (
            self._postings[
                concat_ranges(self._list_starts[term_ids], self._frequencies[term_ids])
            ]
            & _POSITION_MASK
        )
        candidate_starts = (positions - rarest_offsets[phrase_ids])[
            :, None
        ] - np.arange(slack + 1)
        candidates = distinct(
            ((phrase_ids << _POSITION_BITS)[:, None] + candidate_starts)[
                candidate_starts >= 0
            ]
        )
        phrase_ids = candidates >> _POSITION_BITS
        starts = candidates & _POSITION_MASK
        for offsets in other_offsets:
            expected = starts + offsets[phrase_ids]
            within_slack = (
                self._next_posting(phrases[phrase_ids, offsets[phrase_ids]], expected)
                <= expected + slack
            )
            phrase_ids = phrase_ids[within_slack]
            starts = starts[within_slack]
        first_term_matches = (
            self._next_posting(phrases[phrase_ids, 0], starts) == starts
        )
        return phrase_ids[first_term_matches], starts[first_term_matches]

    def _next_posting(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after the given position, or a value past all positions if none."""
        term_keys = term_ids << _POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, term_keys + positions)]
            - term_keys
        )


def _search_segments(
    phrases: _Phrases, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        segment = _Segment(row)
        segment_term_ids = (
            pc.index_in(phrases.terms, segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for phrase_rows in phrases.by_length:
            candidates = phrase_rows[
                (segment_term_ids >= 0)[phrase_rows[:, 1:]].all(axis=1)
            ]
            for phrase_ids, starts, ends in segment.matches(
                segment_term_ids[candidates[:, 1:]], slack
            ):
                item_keys = candidates[phrase_ids, 0].astype(np.int64) << _POSITION_BITS
                starts, ends = merge_spans(item_keys + starts, item_keys + ends)
                doc_indices = segment.document_at(starts & _POSITION_MASK)
                yield {
                    "segment": np.full(len(doc_indices), row["segment"].as_py()),
                    "number": doc_indices,
                    "doc_id": segment.documents.field("doc_id").take(doc_indices),
                    "fingerprint": segment.documents.field("fingerprint").take(
                        doc_indices
                    ),
                    "item_id": phrases.item_ids.take(starts >> _POSITION_BITS),
                    "start": (starts & _POSITION_MASK)
                    - segment.first_words[doc_indices],
                    "end": (ends & _POSITION_MASK) - segment.first_words[doc_indices],
                }
