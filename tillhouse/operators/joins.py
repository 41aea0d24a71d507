"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.scratch import materialize

# Row limit for broadcasting a narrow table to avoid shuffling the larger side of a join.
MAX_BROADCAST_ROWS = 2_000_000

# Maximum Bloom filter size in 64-bit words. The false positive rate is 6 percent at four million keys.
_SIEVE_WORDS = 1 << 20


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    match_nulls: bool = False,
    how: str = "left",
) -> DataFrame:
    """Join `df` to the non-key columns of `table`, which must be unique on the join keys `on`.

    Spark broadcasts the table if it is small enough and shuffles it otherwise. Adaptive query execution
    can split skewed partitions, but only if both sides come directly from an exchange and no downstream
    operator reuses the join's partitioning. An aggregate joined back on its grouping key does not
    qualify. Null-safe equality partitions by derived keys, so it always qualifies.
    """
    if not match_nulls:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in on))
    key_aliases = {key: f"_their_{key}" for key in on}
    join_condition = " AND ".join(
        f"`{left_key}` <=> `{right_key}`" for left_key, right_key in key_aliases.items()
    )
    return df.join(
        table.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def broadcast_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join a narrow, materialized lookup table, broadcasting it if it has at most `MAX_BROADCAST_ROWS` rows.

    Falls back to `lookup_join` if the table is larger or the session has disabled broadcast joins.
    """
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_disabled or lookup_df.count() > MAX_BROADCAST_ROWS:
        return lookup_join(df, lookup_df, on)
    lookup_cols = (name for name in lookup_df.columns if name not in on)
    return df.join(broadcast(lookup_df), list(on), "left").select(
        *df.columns, *lookup_cols
    )


def split_by_key_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `table` and rows that definitely do not.

    The table's keys populate a single-hash Bloom filter of bounded size, so more keys only raise the false
    positive rate. Key types must match on both sides, and null is treated as an ordinary key.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in on)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_SIEVE_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    bloom_filter = broadcast(
        table.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def sparse_lookup_join(
    materialized_df: DataFrame, table: DataFrame, on: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Perform a one-to-one left join with few expected matches, shuffling only the candidate rows.

    `keys_df` must be materialized and contain every key in `table`.
    """
    candidates_df, unmatched_df = split_by_key_filter(materialized_df, keys_df, on)
    return union_all([candidates_df.join(table, list(on), "left"), unmatched_df])


def filter_by_keys(stored: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose `key` exists in the materialized `keys_df`.

    Spark knows a materialized table's size at planning time, so it can broadcast a small key set and filter
    the large table during the scan. An anti or outer join from the keys could only broadcast the large side.
    """
    return lookup_join(stored, keys_df.select(key), [key], how="left_semi")


def with_exists_flag(df: DataFrame, table: DataFrame, key: str, name: str) -> DataFrame:
    """Add boolean column `name` indicating whether `key` exists in `table`, which must be unique on that key."""
    flagged_df = lookup_join(df, table.select(key, lit(True).alias(name)), [key])
    return flagged_df.withColumn(name, isnotnull(name))


def nullify_unmatched_keys(
    df: DataFrame, table: DataFrame, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Set `key` to null where it has no match in `table`, and add the given `columns` from `table`."""
    joined_df = lookup_join(
        df, table.select(key, col(key).alias("_known"), *columns), [key]
    )
    return joined_df.withColumn(key, col("_known")).drop("_known")


def nullify_keys_via_anti_join(
    df: DataFrame, table: DataFrame, key: str, keys_df: DataFrame
) -> DataFrame:
    """Like `nullify_unmatched_keys`, but use an anti join to avoid shuffling `df` when few keys are unmatched.

    `keys_df` must be materialized and contain every key in `df`.
    """
    distinct_keys = keys_df.select(key).filter(isnotnull(key)).distinct()
    unmatched_keys = materialize(
        distinct_keys.join(table.select(key), key, "left_anti").withColumn(
            "_is_stray", lit(True)
        )
    )
    flagged_df = broadcast_lookup_join(df, unmatched_keys, [key])
    return flagged_df.withColumn(key, when(isnull("_is_stray"), col(key))).drop(
        "_is_stray"
    )
