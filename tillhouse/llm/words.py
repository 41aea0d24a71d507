"""Vectorised tokenization and word hashing over batches of UTF-8 encoded texts."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count


def _build_byte_mask_table(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = _build_byte_mask_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask_table(rb"[0-9A-Za-z\x80-\xFF]")

# The multipliers of the SplitMix64 finaliser, and its odd increment.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def word_count(text_col: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Adjacent spans are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), dtype=bool)
    is_span_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed across the whole batch. Null texts have no words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte offset `text_starts[t]` and contains `counts[t]`
    words, starting at word index `first[t]`. Both `text_starts` and `first` have a trailing end offset.
    """

    def __init__(
        self, texts: pa.Array, word_byte_mask: bytes = NOT_SPACE, *, lower: bool = False
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Trailing padding lets `hashes` read eight bytes from any offset within a word.
        joined = b" ".join([b"", *encoded, b" " * 8])
        self.data = joined.lower() if lower else joined
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        self._inside = np.frombuffer(self.data.translate(word_byte_mask), dtype=bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, dtype=np.uint8)[self._inside]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).astype(np.uint64)
            return mix64(
                (uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * _GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_indices = np.flatnonzero(self.ends - self.starts > 8)
        tail_counts = (self.ends[long_indices] - self.starts[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + 8 * concat_ranges(1, tail_counts),
            self.ends[word_indices],
        )
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + np.add.reduceat(tail_hashes, np.cumsum(tail_counts) - tail_counts)
        )
        return hashes
