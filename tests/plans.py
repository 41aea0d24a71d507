"""Helpers for inspecting the physical plans of DataFrames and of a job's writes."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

_stdout_lock = Lock()


def get_plan_text(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_shuffles_by(column: str, plan: str) -> int:
    """Count the shuffles whose first hash partitioning key is `column`."""
    return len(
        re.findall(rf"Exchange hashpartitioning\((?:coalesce\()?{column}#", plan)
    )


@contextmanager
def plans_written() -> Iterator[dict[str, str]]:
    """Capture the plan of the last write to each table inside the block, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path.split("/")[-2]] = get_plan_text(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans
