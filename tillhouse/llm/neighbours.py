"""Maximum inner product search using random rotation and one-bit quantisation.

Based on Gao and Long, "RaBitQ" (2024). Each vector's residual from the centroid is randomly rotated, and only the
signs are kept. Together with three scalars they give an unbiased estimate of any inner product and an error
bound. Only vectors whose upper bound reaches the best exact scores so far are rescored exactly.

A search pairs every query block with every index block. Blocks have a fixed size, so neither side is
broadcast or collected, and duplicate vectors cannot cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.batches import (
    Columns,
    list_array_to_matrix,
    map_batches,
    matrix_to_list_array,
)
from tillhouse.operators.scratch import materialize

# Short vectors are rotated into this many dimensions, since the error falls with the square root of the code length.
_MIN_CODE_BITS = 256

# Blocks are sized so that their unpacked codes have at most this many entries.
_BLOCK_BITS = 1 << 23
_QUERY_BATCH_SIZE = 64

_ENCODED_SCHEMA = (
    "code array<long>, scale double, deviation double, along_centre double"
)
_RESULT_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Quantiser:
    """A one-bit quantiser defined by a centroid and a rotation matrix with one orthonormal row per dimension."""

    centre: np.ndarray
    rotation: np.ndarray

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def _directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit residual and its distance from the centroid."""
        residuals = vectors - self.centre
        distances = np.linalg.norm(residuals, axis=1)
        return (
            residuals / np.where(distances > 0, distances, 1)[:, None]
        ) @ self.rotation, distances

    def encode(self, vectors: np.ndarray) -> Columns:
        """Encode vectors as packed sign bits and correction scalars."""
        directions, distances = self._directions(vectors)
        alignment = np.clip(
            np.abs(directions).sum(axis=1) / math.sqrt(self.bits), 1e-9, 1
        )
        return {
            "code": matrix_to_list_array(
                np.packbits(directions > 0, axis=1).view(np.int64)
            ),
            "scale": distances / alignment / math.sqrt(self.bits),
            "deviation": distances
            * np.sqrt(1 - alignment**2)
            / alignment
            / math.sqrt(self.bits - 1),
            "along_centre": (vectors - self.centre) @ self.centre,
        }

    def estimates(
        self, queries: np.ndarray, encoded: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products with all encoded vectors, and their standard errors."""
        signs = (
            np.unpackbits(
                list_array_to_matrix(encoded["code"]).view(np.uint8), axis=1
            ).astype(np.float32)
            * 2
            - 1
        )
        scale, deviation, along_centre = (
            encoded[name].to_numpy() for name in ("scale", "deviation", "along_centre")
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            directions, distances = self._directions(batch)
            for query, distance, dot_products in zip(
                batch, distances, directions.astype(np.float32) @ signs.T
            ):
                yield distance * scale * dot_products + along_centre + query @ self.centre, distance * deviation


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of valid vectors with their codes and scalars, and the quantiser that encoded them."""

    quantiser: Quantiser
    rows: DataFrame


def build_vector_index(
    embeddings: DataFrame, *, sample_rows: int = 4096, seed: int = 0
) -> VectorIndex:
    """Encode every row of `embeddings` (vec_id, embedding), estimating the centroid from at most `sample_rows` rows.

    Rows are skipped if their id is null, or their vector is null, empty or zero, has a null or non-finite
    component, or is not of the most common length. Duplicate rows are indexed separately. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    most_common = (
        valid_vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions, row_count = most_common or (1, 1)
    vectors = valid_vectors.filter(size("vector") == dimensions)
    sample = (
        vectors.sample(min(1.0, sample_rows / row_count), seed)
        .select("vector")
        .limit(sample_rows)
        .toArrow()
    )
    centroid = (
        list_array_to_matrix(sample["vector"]).mean(axis=0, dtype=np.float64)
        if len(sample)
        else np.zeros(dimensions)
    )
    bits = max(_MIN_CODE_BITS, 64 * math.ceil(dimensions / 64))
    quantiser = Quantiser(
        centroid,
        np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimensions)))[0].T,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                **quantiser.encode(list_array_to_matrix(batch["vector"])),
            }

    encoded = map_batches(
        vectors,
        encode_batches,
        f"vec_id long, vector {dict(vectors.dtypes)['vector']}, {_ENCODED_SCHEMA}",
    )
    return VectorIndex(quantiser, _with_serial_id(encoded))


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, *, error_margin: float = 3.0
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and exact `score` for up to `k` nearest neighbours of each query.

    Ties go to the smaller id. Vectors with the query's own id are excluded. A neighbour is missed only if its
    score is underestimated by more than `error_margin` standard errors. Queries are validated like indexed vectors,
    and duplicate queries are answered separately. The result is empty if there are no queries or the index is empty.
    """
    quantiser = index.quantiser
    valid_queries = _with_serial_id(
        _filter_valid_vectors(queries).filter(size("vector") == len(quantiser.centre))
    )
    rows_per_block = max(1, _BLOCK_BITS // quantiser.bits)
    num_index_blocks = index.rows.count() // rows_per_block + 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    query_count = valid_queries.count()
    num_query_blocks = (
        max(
            query_count // rows_per_block,
            min(parallelism // num_index_blocks, query_count // _QUERY_BATCH_SIZE) - 1,
        )
        + 1
    )

    def search_cell(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(index_block):
            return _RESULT_SCHEMA.empty_table()
        return _search_block(quantiser, query_block, index_block, k, error_margin)

    query_cells = _replicate_to_grid(
        valid_queries, "query_block", num_query_blocks, "index_block", num_index_blocks
    )
    index_cells = _replicate_to_grid(
        index.rows, "index_block", num_index_blocks, "query_block", num_query_blocks
    )
    cell_key = ["query_block", "index_block"]
    candidates = (
        query_cells.groupBy(*cell_key)
        .cogroup(index_cells.groupBy(*cell_key))
        .applyInArrow(
            search_cell, "query long, query_id long, vec_id long, score double"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    return vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _with_serial_id(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def _replicate_to_grid(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row to one block, then replicate it once for every block on the other side of the join."""
    with_block = df.withColumn(
        block_column, pmod(xxhash64("serial"), num_blocks).cast("int")
    )
    return with_block.withColumn(
        replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


def _search_block(
    quantiser: Quantiser,
    queries: pa.Table,
    index_block: pa.Table,
    k: int,
    error_margin: float,
) -> pa.Table:
    """Return each query's `k` nearest neighbours within one index block."""
    ids = index_block["vec_id"].to_numpy()
    vectors = list_array_to_matrix(index_block["vector"])
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = list_array_to_matrix(queries["vector"]).astype(np.float64)
    neighbour_ids, neighbour_scores = [], []
    for query_id, query, (estimate, std_error) in zip(
        query_ids, query_vectors, quantiser.estimates(query_vectors, index_block)
    ):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > 2 * k:
            top_candidates = candidates[
                np.argpartition(estimate[candidates], -2 * k)[-2 * k :]
            ]
            threshold = np.sort(_exact_scores(vectors[top_candidates], query))[-k]
            should_rescore = (
                estimate + error_margin * std_error >= threshold - 1e-9 * abs(threshold)
            )
            should_rescore[top_candidates] = True
            candidates = candidates[should_rescore[candidates]]
        scores = _exact_scores(vectors[candidates], query)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        neighbour_ids.append(ids[candidates[top_k]])
        neighbour_scores.append(scores[top_k])
    query_indices = np.repeat(
        np.arange(len(queries)), [len(neighbours) for neighbours in neighbour_ids]
    )
    columns = [
        queries["serial"].to_numpy()[query_indices],
        query_ids[query_indices],
        *map(np.concatenate, (neighbour_ids, neighbour_scores)),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products, summing left to right so that identical vectors tie regardless of row position."""
    return np.cumsum(vectors * query, axis=1)[:, -1]
