"""Per-key streaming state, kept in Spark's RocksDB state store using built-in aggregations.

In update mode, an aggregation emits each key in a batch exactly once. A second aggregation over that
output therefore sees one row per key per batch, which is enough to identify a key's first batch and its
previous value. State has a fixed size per key, a batch reads only the state of its own keys, and
hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, isnotnull, least, struct, when

from tillhouse.session import is_local_mode
from tillhouse.sources.feeds import Feed
from tillhouse.staging.models import versions

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's RocksDB instance preallocates megabytes of disk while still empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Spark rejects chained aggregations in update mode, because the downstream one sees a key again on each update.
    # That behavior is intended here, and there is no watermark that could drop rows.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
_PARTITIONS = "spark.sql.shuffle.partitions"
_starting = Lock()


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings to the session. Queries started inside the block keep a copy."""
    settings = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each aggregation opens one RocksDB instance per partition, and a single machine gains nothing from hundreds.
        settings[_PARTITIONS] = str(
            min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)
        )
    with _starting:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def with_batch_count(aggregated: DataFrame, key: str, value_column: str) -> DataFrame:
    """Add `turn` to a streaming aggregate: the number of batches containing the key, including the current one."""
    return aggregated.groupBy(key).agg(
        F.max(value_column).alias(value_column), count("*").alias("turn")
    )


def aggregate_with_previous(
    stream: DataFrame, key: str, aggregate: Column
) -> DataFrame:
    """Return a non-decreasing `aggregate` for each key in a batch, `before` (null for new keys) and `after` it."""
    with_counts = with_batch_count(
        stream.groupBy(key).agg(aggregate.alias("value")), key, "value"
    )
    last_two_values = with_counts.groupBy(key).agg(
        expr("max(if(turn % 2 = 1, value, NULL)) AS odd"),
        expr("max(if(turn % 2 = 0, value, NULL)) AS even"),
    )
    previous_value = when(isnotnull("even"), least("odd", "even"))
    return last_two_values.select(
        key, previous_value.alias("before"), greatest("odd", "even").alias("after")
    )


def get_version_changes(raw_stream: DataFrame, feed: Feed, *fields: str) -> DataFrame:
    """Return each entity's latest version `before` and `after` the batch, as structs of `ingested_at` and `fields`."""
    return aggregate_with_previous(
        versions(raw_stream, feed.only(fields)),
        feed.key.name,
        F.max(struct("ingested_at", *fields)),
    )


def filter_changed(version_changes: DataFrame) -> DataFrame:
    """Keep only the keys whose value changed in the batch."""
    return version_changes.filter("before IS DISTINCT FROM after")
