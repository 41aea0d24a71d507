"""Score document quality with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over twelve transformed document-level features. Good prose has low
variance and is surrounded by high-variance poor text, which calls for per-class covariances rather than a linear
decision boundary. Covariances are shrunk as in Friedman, "Regularized Discriminant Analysis" (1989), so the model
tolerates small training sets and constant features. Fitting needs only sums over the labelled rows, without sampling.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.batches import (
    Columns,
    list_array_to_matrix,
    map_batches,
    map_chunks,
    matrix_to_list_array,
)
from tillhouse.llm.words import TokenizedTexts, hash_ngrams, run_start_mask
from tillhouse.operators.scratch import materialize

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "short_words",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)

_OTHER, _CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _LINE_BREAK = range(6)
_BYTES_BY_CHAR_CLASS = {
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _SENTENCE_MARK: b".,;:?'\"()-",
    _SYMBOL: b"!#$%&*+/<=>@[\\]^_`{|}~",
    _LINE_BREAK: b"\n",
}
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (
            char_class
            for char_class, members in _BYTES_BY_CHAR_CLASS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)

# Pack (text index, hash) into one sort key: the index in the high bits, the truncated hash in the low bits.
_HASH_BITS = 44


@dataclass(frozen=True)
class Gaussian:
    """The distribution of one class. `whitener` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitener)
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - 0.5 * np.square(whitened).sum(axis=1)
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row."""
        return 0.5 + 0.5 * np.tanh(
            (self.good.log_density(features) - self.poor.log_density(features)) / 2
        )


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` (doc_id, quality) and return `doc_id`, `score` and `predicted` for every document.

    Texts are read once, and scores depend only on the text. Null text is scored as an empty string.
    Duplicate rows are each scored, and empty input returns no rows. Labels other than 0 and 1 or with a null
    id are ignored, duplicate labels count once, and an id with both labels contributes to both classes.
    Without labels every score is 0.5, which predicts 1. Other columns are ignored.
    """
    features = materialize(document_statistics(docs))
    return score_quality(features, fit_quality(features, labels))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` feature array, in the order of `STATISTICS`."""

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "statistics": matrix_to_list_array(text_statistics(chunk["text"])),
        }

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_chunks(texts, extract_features, "doc_id long, statistics array<double>")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, with log-scaled counts and ratios arcsine-transformed to stabilise variance."""
    words = TokenizedTexts(texts)
    text_indices = words.owners()
    lengths = words.ends - words.starts
    hashes = words.hashes()
    char_classes = np.frombuffer(
        words.data.translate(_CHAR_CLASS_BY_BYTE), dtype=np.uint8
    )

    def sum_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=len(texts))

    def count_duplicate_ngrams(n: int) -> np.ndarray:
        ngram_hashes = hash_ngrams(hashes, n)
        ngram_text_indices = text_indices[: len(ngram_hashes)]
        keys = (ngram_text_indices << _HASH_BITS) | (
            ngram_hashes >> (64 - _HASH_BITS)
        ).astype(np.int64)
        sorted_keys = np.sort(keys[ngram_text_indices == text_indices[n - 1 :]])
        return sum_per_text(sorted_keys[~run_start_mask(sorted_keys)] >> _HASH_BITS)

    char_class_counts = [
        np.diff(
            np.searchsorted(
                np.flatnonzero(char_classes == char_class), words.text_starts
            )
        )
        for char_class in _BYTES_BY_CHAR_CLASS
    ]
    word_feature_counts = [
        sum_per_text(text_indices[lengths <= 3]),
        sum_per_text(text_indices[char_classes[words.ends - 1] == _SYMBOL]),
        sum_per_text(
            text_indices[1:][
                (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
            ]
        ),
        count_duplicate_ngrams(1),
        count_duplicate_ngrams(3),
    ]
    total_words = np.maximum(words.counts, 1)
    ratios = np.vstack(
        [
            char_class_counts / np.diff(words.text_starts),
            word_feature_counts / total_words,
        ]
    )
    log_sizes = np.log1p(
        [words.counts, sum_per_text(text_indices, lengths) / total_words]
    )
    return np.vstack([log_sizes, np.arcsin(np.sqrt(ratios))]).T


def fit_quality(
    features: DataFrame, labels: DataFrame, *, pooling: float = 0.5, ridge: float = 0.1
) -> QualityModel:
    """Fit a Gaussian per class using all labelled rows.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, then by `ridge` towards the overall
    variances, scaled to the class's own spread. This keeps the higher-variance class wider in every direction, so
    unseen kinds of poor text still score low. A class without labels uses the other's mean and covariance.
    """
    moments = _compute_class_moments(features, labels)
    class_counts = moments[:, 0, 0]
    moments = np.array(
        [
            class_moments if class_moments[0, 0] else moments.sum(axis=0)
            for class_moments in moments
        ]
    )
    (poor_mean, poor_covariance), (good_mean, good_covariance) = map(
        _mean_and_covariance, moments
    )
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    pooled = priors[0] * poor_covariance + priors[1] * good_covariance
    variances = np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)

    def build_gaussian(
        mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> Gaussian:
        blended = (1 - pooling) * covariance + pooling * pooled
        scale = max(np.mean(np.diag(blended) / variances), 1e-2)
        regularised = (1 - ridge) * blended + ridge * scale * np.diag(variances)
        return Gaussian(
            mean, np.linalg.inv(np.linalg.cholesky(regularised)), float(np.log(prior))
        )

    poor = build_gaussian(poor_mean, poor_covariance, priors[0])
    good = build_gaussian(good_mean, good_covariance, priors[1])
    return QualityModel(poor, good)


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `predicted` (1 if the score is at least 0.5, else 0)."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            yield {
                "doc_id": batch["doc_id"],
                "score": model.score(list_array_to_matrix(batch["statistics"])),
            }

    scored = map_batches(features, score_batches, "doc_id long, score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _compute_class_moments(features: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, features) with itself over the rows of each class."""
    dim = len(STATISTICS) + 1

    def sum_partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((2, dim, dim))
        for batch in filter(len, batches):
            design_matrix = np.column_stack(
                [np.ones(len(batch)), list_array_to_matrix(batch["statistics"])]
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["quality"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield {"cell": np.arange(sums.size), "total": sums.ravel()}

    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    partial_sums = map_batches(
        features.join(valid_labels, "doc_id"),
        sum_partition_moments,
        "cell long, total double",
    )
    moments = np.zeros(2 * dim * dim)
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments[flat_index] = total
    return moments.reshape(2, dim, dim)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
