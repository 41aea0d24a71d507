"""Compare a DataFrame against a DuckDB reference query over the same Parquet tables."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found: list[tuple], wanted: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"
    for actual, expected in zip(_sort_rows(found), _sort_rows(wanted)):
        assert actual == expected or all(
            map(_same, actual, expected)
        ), f"\n{actual}\ninstead of\n{expected}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[str, Future]:
    """Run `check` concurrently on the parameters of every selected test that uses this fixture.

    Small queries mostly wait on Spark, so running them concurrently takes a third of the time.
    Returns each test's future, keyed by node id.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            test.nodeid: pool.submit(check, **test.callspec.params)
            for test in tests
            if test.module is request.module
        }
