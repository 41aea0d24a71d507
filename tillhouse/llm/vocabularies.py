"""Load tokenizer files and count tokens with `tokenizers` or `sentencepiece`."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.batches import bounded_slices

TokenCounter = Callable[[pa.Array], np.ndarray]

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

# The libraries use about 100 bytes per token, so encode in small batches to limit memory usage.
_ENCODE_BATCH_SIZE = 1 << 18
_ENCODING_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. It is serialized with the tasks, so only the submitting machine needs the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, filename: str, folder: str | None = None) -> "Vocabulary":
        """Read a `.json` (`tokenizers`) or `.model` (`sentencepiece`) file, by default from `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{filename} is neither a .json nor a .model file.")
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    def version_digest(self) -> str:
        """Return a SHA-256 digest of the library name, library version and file contents."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> TokenCounter:
        """Load the tokenizer and return a function that maps non-null texts to token counts."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return _make_token_counter(
                lambda texts: processor.encode(texts, num_threads=1)
            )

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_counter = _make_token_counter(
            lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
        return (
            _make_distinct_word_counter(token_counter)
            if _splits_before_spaces(tokenizer)
            else token_counter
        )


def _make_token_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    def count_tokens(texts: pa.Array) -> np.ndarray:
        estimated_sizes = pc.binary_length(texts).to_numpy() + _ENCODING_OVERHEAD_BYTES
        batches = (
            texts[batch_slice].to_pylist()
            for batch_slice in bounded_slices(estimated_sizes, _ENCODE_BATCH_SIZE)
        )
        return np.fromiter(
            (len(tokens) for batch in batches for tokens in encode(batch)),
            dtype=np.int64,
        )

    return count_tokens


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether tokens always split between non-whitespace and a following space, as in plain byte-level BPE."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config["type"],
        pre_tokenizer_config.get("use_regex"),
        pre_tokenizer_config.get("add_prefix_space"),
    ) == ("ByteLevel", True, False) and not any(
        token.lstrip or token.rstrip or " " in token.content for token in added_tokens
    )


def _make_distinct_word_counter(token_counter: TokenCounter) -> TokenCounter:
    """Wrap a counter to split texts before spaces that are token boundaries and encode each distinct segment once."""

    def count_by_words(texts: pa.Array) -> np.ndarray:
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(text_bytes), dtype=np.uint8)
        text_starts = np.cumsum([0, *map(len, text_bytes)])
        # Visible ASCII characters and U+00C0 to U+07FF are never whitespace.
        ends_non_whitespace = (data > 0x20) & (data < 0x7F)
        ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ends_non_whitespace[:-1] & (data[1:] == 0x20)
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)

        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_encoded = segments.dictionary_encode()
        cumulative_tokens = np.concatenate(
            [
                [0],
                np.cumsum(
                    token_counter(dict_encoded.dictionary)[
                        dict_encoded.indices.to_numpy()
                    ]
                ),
            ]
        )
        return np.diff(cumulative_tokens[np.searchsorted(offsets, text_starts)])

    return count_by_words
