"""Split records into shards of nearly equal size using sample-based range partitioning.

Records are ordered by a seeded hash of their key. Quantiles of a size-weighted sample split this order into
many small ranges; exact range sizes are then computed, and oversized ranges are resampled and split again.
Each shard consists of consecutive whole ranges. Sorting happens per range, so the work is distributed across
the cluster even with few shards. Everything runs in the JVM.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm.rows import restore_columns, stash_columns
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.scratch import materialize
from tillhouse.operators.slicing import count_cuts

# Keep ranges small enough to sort quickly, but cap their number to bound the sample size.
_RANGE_BYTES = 64 << 20
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 12

# Fields of the `position` sort key. Later attempts use more fields, so they can split records that tie on earlier ones.
_POSITION_FIELDS = ("key", "tiebreak", "copy")
_FIELD_COUNT_BY_ATTEMPT = (1, 2, 2)
_MIN_LONG = -(1 << 63)

Position = tuple[int, int, int]


def text_size(text_column: str) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 for null) plus 16 bytes for its id and length."""
    return coalesce(octet_length(text_column), lit(0)).cast("long") + 16


def assign_shards(
    records: DataFrame,
    num_shards: int,
    *,
    size: Column,
    key: Column,
    tiebreak: Column,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Assign each record a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    A shard's size differs from the mean by at most `tolerance` times the mean plus one record. Records with the
    same `key` are adjacent, and are split only if they overflow a range. The result is deterministic and
    independent of input partitioning, unless duplicates of a single row overflow a range.

    Null keys and tiebreaks are treated as ordinary values, and a size that is null or below 1 counts as 1. Duplicate
    rows each get a slot. With fewer records than shards, some shards stay empty; empty input returns no rows.
    Existing `shard` and `slot` columns are replaced, and all others are preserved.
    """
    fields = (xxhash64(lit(seed), key), xxhash64(tiebreak), lit(0).cast("long"))
    position = struct(
        *(field.alias(name) for field, name in zip(fields, _POSITION_FIELDS))
    )
    keyed_records = stash_columns(
        records, position=position, size=greatest(size.cast("long"), lit(1))
    )
    sizes = materialize(keyed_records.select("position", "size"))

    boundaries: list[Position] = []
    range_stats = _measure(sizes, boundaries)
    total_size = sum(stats["size"] for stats in range_stats)
    target_size = max(
        1.0,
        min(
            total_size / num_shards * tolerance / 2,
            max(_RANGE_BYTES, total_size / _MAX_RANGES),
        ),
    )
    for attempt in count():
        oversized_ranges = [
            stats["range"]
            for stats in range_stats
            if stats["size"] - stats["largest"] > 2 * target_size
        ]
        if not oversized_ranges:
            break
        if attempt == len(_FIELD_COUNT_BY_ATTEMPT):
            # Only duplicate rows remain to be split. Materialize their generated ids so they are stable across passes.
            unique_position = col("position").withField(
                "copy", monotonically_increasing_id()
            )
            keyed_records = sizes = materialize(
                keyed_records.withColumn("position", unique_position)
            )
        sample = _with_range(_sample_by_size(sizes, target_size, attempt), boundaries)
        boundaries = sorted(
            {
                *boundaries,
                *_weighted_quantiles(sample, oversized_ranges, target_size, attempt),
            }
        )
        range_stats = _measure(sizes, boundaries)

    assignments = _assign_ranges_to_shards(range_stats, num_shards, total_size)
    shard_lookup = create_literal_df(
        records.sparkSession,
        assignments,
        "range int, shard int, first_slot long",
        in_plan=False,
    )
    offset_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    )
    sharded = _with_range(keyed_records, boundaries).join(
        broadcast(shard_lookup), "range", "left"
    )
    return restore_columns(
        sharded.withColumn("slot", col("first_slot") + offset_in_range),
        records,
        "shard",
        "slot",
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory partitioned as `shard=<n>/part=<m>`, with parts and rows ordered by slot."""
    (
        sharded.withColumn("part", expr(f"slot DIV {rows_per_file}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(output_dir)
    )


def _with_range(df: DataFrame, boundaries: Sequence[Position]) -> DataFrame:
    json_boundaries = [
        json.dumps(dict(zip(_POSITION_FIELDS, boundary))) for boundary in boundaries
    ]
    return count_cuts(df, "position", json_boundaries, "range", in_plan=False)


def _measure(sizes: DataFrame, boundaries: Sequence[Position]) -> list[Row]:
    """Collect the row count, total size and largest record size of each non-empty range, in range order."""
    aggregates = [
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    ]
    return sorted(
        _with_range(sizes, boundaries).groupBy("range").agg(*aggregates).collect()
    )


def _sample_by_size(sizes: DataFrame, target_size: float, attempt: int) -> DataFrame:
    """Sample records with probability proportional to size, adding the sampling `weight` of each."""
    interval = target_size / _SAMPLES_PER_RANGE
    uniform_hash = pmod(xxhash64("position", lit(attempt)), 1 << 52) / (1 << 52)
    return sizes.filter(uniform_hash * interval < col("size")).withColumn(
        "weight", greatest("size", lit(round(interval)))
    )


def _weighted_quantiles(
    sample: DataFrame, oversized_ranges: Sequence[int], target_size: float, attempt: int
) -> Iterator[Position]:
    """Return the sampled positions where an oversized range's cumulative weight crosses a multiple of `target_size`."""
    split_fields = (
        _POSITION_FIELDS[: _FIELD_COUNT_BY_ATTEMPT[attempt]]
        if attempt < len(_FIELD_COUNT_BY_ATTEMPT)
        else _POSITION_FIELDS
    )
    fields = [
        (col("position")[name] if name in split_fields else lit(_MIN_LONG)).alias(name)
        for name in _POSITION_FIELDS
    ]
    # A WHERE predicate on `range` would be pushed down through the binary search and double in size at every step.
    weight = expr(
        f"sum(weight) FILTER (WHERE range IN ({', '.join(map(str, oversized_ranges))})) AS weight"
    )
    quantiles = (
        sample.groupBy("range", *fields)
        .agg(weight)
        .filter("weight IS NOT NULL")
        .withColumn(
            "before",
            F.sum("weight").over(Window.partitionBy("range").orderBy(*_POSITION_FIELDS))
            - col("weight"),
        )
        .filter(
            f"before > 0 AND ceil((before + weight) / {target_size}D) > ceil(before / {target_size}D)"
        )
    )
    return map(tuple, quantiles.select(*_POSITION_FIELDS).collect())


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_shards: int, total_size: int
) -> Iterator[dict[str, int]]:
    """Assign each range to the shard that contains its midpoint."""
    cumulative_size, rows_per_shard = 0, Counter()
    for stats in range_stats:
        shard = (2 * cumulative_size + stats["size"]) * num_shards // (2 * total_size)
        yield {
            "range": stats["range"],
            "shard": shard,
            "first_slot": rows_per_shard[shard],
        }
        cumulative_size += stats["size"]
        rows_per_shard[shard] += stats["rows"]
