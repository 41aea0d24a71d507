"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently and return their results in order. Exceptions propagate after all have finished."""
    # Each thread needs its own copy of the local properties, where Spark stores the query's execution ID.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `action` to all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
