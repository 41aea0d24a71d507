"""Pass texts to vectorized functions in chunks of a few megabytes, keeping task memory independent of input size."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 3 << 20

_SMALL_BUFFER_CONF = {
    # Each task holds several copies of a batch (64 MB by default), off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    # Vectored reads from a mounted directory use an unbounded thread pool. Each thread retains an off-heap
    # buffer the size of the largest text column chunk it has read.
    "parquet.hadoop.vectored.io.enabled": False,
}

# Per-row overhead on top of the text size. Limits the number of short texts in a chunk.
_ROW_OVERHEAD_BYTES = 256

Columns = Mapping[str, Any]


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most `limit`. An oversized item gets its own slice."""
    cumulative = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - costs[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `chunk_bytes` in the `text` column. An oversized row gets its own chunk."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in _chunk_slices(batch["text"], chunk_bytes)
    )


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Arrow and glibc retain freed memory, and Spark reuses its Python workers. That memory would otherwise count
    against the executor in all later stages, including those that run no Python.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def configure_small_buffers(spark: SparkSession) -> None:
    """Apply small-buffer settings unless already configured. They are not restored, because evaluation is lazy."""
    for key, value in _SMALL_BUFFER_CONF.items():
        if (
            spark.conf.get(key, None) is None
            and spark.conf.get(f"spark.hadoop.{key}", None) is None
        ):
            spark.conf.set(key, value)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(dict(columns), schema=arrow_schema)
            for columns in func(batches)
        )
        release_memory()

    configure_small_buffers(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk from `iter_text_chunks` and return the results as a DataFrame."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per text. `func` receives a chunk of each argument, texts first."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                dict(func(*(array[chunk_slice] for array in arrays))),
                schema=arrow_schema,
            )
            for chunk_slice in _chunk_slices(arrays[0], chunk_bytes)
        ]
        release_memory()
        return pa.concat_batches(results).to_struct_array()

    configure_small_buffers(spark)
    return arrow_udf(apply_in_chunks, schema)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)
