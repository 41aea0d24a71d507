"""Inject a failure at a chosen point in a job to simulate a node crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrameWriter

_write = DataFrameWriter.parquet
_failure_targets: list[str] = []
_lock = Lock()


class Stopped(Exception):
    """Raised when a test injects a job failure."""


def _write_or_fail(writer: DataFrameWriter, path: str) -> None:
    if any(f"/{table}/" in path for table in tuple(_failure_targets)):
        raise Stopped(path)
    _write(writer, path)


@contextmanager
def stop_before_writing(table: str) -> Iterator[None]:
    """Raise `Stopped` on any write to `table` inside the block. Concurrent threads may each target their own table."""
    with _lock:
        _failure_targets.append(table)
        DataFrameWriter.parquet = _write_or_fail
    try:
        yield
    finally:
        with _lock:
            _failure_targets.remove(table)
            DataFrameWriter.parquet = _write_or_fail if _failure_targets else _write
