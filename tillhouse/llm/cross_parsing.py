"""Count the phrases needed to parse a text into substrings of a reference text.

Based on Ziv and Merhav, "A Measure of Relative Entropy Between Individual Sequences" (1993). The reference's
suffix automaton accepts exactly its substrings, so following transitions until one fails yields the longest match.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are split into lanes of this many bytes for vectorized parsing. A phrase cannot cross a lane boundary.
LANE_BYTES = 256

PASSAGE_SEPARATOR = b"\n"
_PADDING = b"\0"

# Bits needed to encode a phrase's length, in addition to its offset in the reference.
_LENGTH_BITS = 4

_ROOT_STATE = 0
_PADDING_SYMBOL, _UNKNOWN_SYMBOL = 0, 1

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
).lower()


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse every run of non-letter ASCII characters into a single space."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join([b"", *(text or b"").translate(_NORMALIZATION_TABLE).split(), b""])
        for text in lowercased
    ]


def pack_lanes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one column per lane, and the index of each lane's source text."""
    lane_counts = [-(-len(text) // LANE_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * LANE_BYTES, _PADDING)
        for text, count in zip(texts, lane_counts)
    )
    matrix = np.frombuffer(padded, dtype=np.uint8).reshape(-1, LANE_BYTES).T.copy()
    return matrix, np.repeat(np.arange(len(texts)), lane_counts)


def build_automaton_edges(reference: bytes) -> np.ndarray:
    """Build the suffix automaton's (state, byte, next state) edges using the online algorithm of Blumer et al. (1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], _ROOT_STATE
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(_ROOT_STATE)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = next_state = transitions[state][byte]
        if length[next_state] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            length.append(length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = (
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    )
    return np.fromiter(edges, dtype=np.dtype((np.int32, 3)))


@dataclass(frozen=True)
class SuffixAutomaton:
    """The suffix automaton of a reference text, stored as an edge list with the text's length in bytes."""

    edges: np.ndarray
    reference_bytes: int

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode one phrase. The cost grows with the reference's length, as match lengths do."""
        return math.log2(self.reference_bytes) + _LENGTH_BITS

    def bits(self, lanes: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each lane's phrases, plus literals for bytes missing from the reference."""
        is_unknown = np.ones(256, dtype=bool)
        is_unknown[self.edges[:, 1]] = is_unknown[_PADDING[0]] = False
        unknown_mask = np.frombuffer(
            lanes.tobytes().translate(is_unknown.tobytes()), dtype=np.uint8
        ).reshape(lanes.shape)
        return self.phrase_bits * self.phrases(lanes) + 8 * unknown_mask.sum(
            axis=0, dtype=np.uint16
        )

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the greedy longest matches in each lane. A byte missing from the reference counts as one phrase."""
        byte_to_symbol, table = self._steps()
        symbols = np.frombuffer(
            lanes.tobytes().translate(byte_to_symbol), dtype=np.uint8
        ).reshape(lanes.shape)
        row_offsets = np.zeros(lanes.shape[1], dtype=np.int32)
        phrase_counts = np.zeros(lanes.shape[1], dtype=np.int32)
        for current_symbols in symbols:
            transitions = table.take(row_offsets + current_symbols)
            phrase_counts += transitions & 1
            row_offsets = transitions >> 1
        return phrase_counts

    def _steps(self) -> tuple[bytes, np.ndarray]:
        """Build the byte-to-symbol mapping and the flattened (state, symbol) transition table.

        Each entry is twice the next state's row offset, plus 1 if the transition starts a phrase. The table is
        large but cheap to build, so it is rebuilt on each use to keep only one language's table in memory.
        """
        states, edge_bytes, targets = self.edges.T
        from_root = states == _ROOT_STATE
        byte_to_symbol = np.full(256, _UNKNOWN_SYMBOL, dtype=np.uint8)
        byte_to_symbol[_PADDING[0]] = _PADDING_SYMBOL
        num_symbols = 2 + int(from_root.sum())
        byte_to_symbol[edge_bytes[from_root]] = np.arange(2, num_symbols)
        symbols = byte_to_symbol[edge_bytes]
        transitions = 2 * num_symbols * targets + from_root

        fallback_row = np.ones(num_symbols, dtype=np.int32)
        fallback_row[_PADDING_SYMBOL], fallback_row[symbols[from_root]] = (
            0,
            transitions[from_root],
        )
        table = np.tile(fallback_row, targets.max(initial=0) + 1)
        table[states * num_symbols + symbols] = transitions
        return byte_to_symbol.tobytes(), table
