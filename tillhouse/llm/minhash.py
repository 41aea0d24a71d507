"""Shingle sets and their MinHash signatures, computed with one permutation hashing.

A single hash assigns a set's shingles to bins, and each bin keeps its minimum (Li, Owen and Zhang, 2012). An
empty bin probes its own random sequence of bins and copies the first non-empty one (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Two sets then match in any given bin with a
probability equal to their Jaccard similarity, at the cost of one hash per shingle.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import (
    TokenizedTexts,
    distinct,
    hash_ngrams,
    concat_ranges,
    run_start_mask,
    mix64,
)

_PROBE_BATCH_SIZE = 1 << 14


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than `shingle_words` words yields a single shingle. A text with no words yields none.
    """
    words = TokenizedTexts(texts, lower=True)
    starts = words.first + shingle_words * np.arange(len(words.first))
    padded_hashes = np.zeros(starts[-1], dtype=np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    shingles = hash_ngrams(padded_hashes, shingle_words)
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def minhash_signatures(sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Return a signature of `num_bins` minimum hashes per sorted set. An empty set's signature is all zeros."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    cells = np.repeat(np.arange(len(sets)) * num_bins, sizes) + _bin_index(
        shingles, num_bins
    )
    is_min = run_start_mask(cells)
    signatures = np.zeros(len(sets) * num_bins, dtype=np.uint64)
    filled = np.zeros(len(sets) * num_bins, dtype=bool)
    signatures[cells[is_min]], filled[cells[is_min]] = shingles[is_min], True

    empty_cells = np.flatnonzero(~filled & np.repeat(sizes > 0, num_bins))
    attempt_count = 0
    while len(empty_cells):
        attempts = attempt_count + np.arange(_PROBE_BATCH_SIZE // len(empty_cells) + 1)
        empty_bins = (empty_cells % num_bins)[:, None]
        probed_cells = (
            empty_cells[:, None]
            - empty_bins
            + _bin_index(mix64(attempts * num_bins + empty_bins), num_bins)
        )
        source_cells = probed_cells[
            np.arange(len(empty_cells)), filled[probed_cells].argmax(axis=1)
        ]
        signatures[empty_cells] = signatures[source_cells]
        empty_cells = empty_cells[~filled[source_cells]]
        attempt_count = attempt_count + len(attempts)
    return signatures.reshape(len(sets), num_bins)


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket per signature and band. Signatures share a bucket if the whole band matches."""
    bin_hashes = mix64(signatures + mix64(np.arange(signatures.shape[1])))
    return bin_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Map each hash to a bin by its high bits, so that sorted hashes fill the bins in order."""
    return (((hashes >> 32) * num_bins) >> 32).astype(np.int64)
