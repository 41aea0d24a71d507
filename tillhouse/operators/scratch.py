"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Unlike a cached DataFrame, a materialized table survives executor loss, supports column pruning on read,
and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local_mode, release_jvm_memory
from tillhouse.sources.folders import ZSTD_PARQUET_OPTIONS, hadoop_path

_NARROW_ROWS_PER_FILE = 1 << 16

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing scope ends, or on application exit if unscoped."""
    scope_folder = _scope_folder.get()
    folder = f"{scope_folder or _get_scratch_root(spark)}/tillhouse-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if scope_folder is None:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    Use this for work that persists its output, such as a job or a streaming micro-batch. DataFrames that
    read an intermediate table must not be used outside the block.
    """
    scope_folder = create_scratch_folder(spark)
    token = _scope_folder.set(scope_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = hadoop_path(spark, scope_folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def _write_and_read(df: DataFrame, folder: str, **options: str) -> DataFrame:
    df.write.mode("append").options(**options).parquet(folder)
    release_jvm_memory(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, *, dense: bool = False) -> DataFrame:
    """Eagerly write `df` to scratch storage and return a DataFrame that reads it back.

    With `dense`, use the same Zstandard compression as warehouse tables instead of the session's codec.
    """
    return _write_and_read(
        df,
        create_scratch_folder(df.sparkSession),
        **(ZSTD_PARQUET_OPTIONS if dense else {}),
    )


def repartition_by_row_count(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a narrow DataFrame to size its output files for an approximate `row_count`.

    Writing directly after a shuffle can produce one small file per partition, and each file needs buffers
    in its writer and every reader. Unlike `coalesce`, this preserves the parallelism of the upstream stage.
    """
    return narrow_df.repartition(row_count // _NARROW_ROWS_PER_FILE + 1)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete any intermediate tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_read(build_fn(), folder)
