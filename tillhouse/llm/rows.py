"""Helpers for processing input rows without relying on their column names or on unique ids.

Operators work on narrow DataFrames and join back to the texts only when necessary. The join key combines
the id with a fingerprint of the text, so null and duplicate ids are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    first,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join

ROW_KEY = ["doc_id", "fingerprint"]

# Maximum Bloom filter size in 64-bit words, regardless of key count. The filter avoids shuffling most texts
# up to about fifty million keys, and becomes less effective beyond that.
_SIEVE_WORDS = 1 << 21


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns` and give the original columns positional names to avoid collisions."""
    return df.select("*", *working_columns.values()).toDF(
        *(f"_{index}" for index in range(len(df.columns))), *working_columns
    )


def restore_columns(
    df: DataFrame, original: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo `stash_columns` and add `result_columns`, replacing any original columns of the same name."""
    restored_columns = [
        (
            col(name.lower())
            if name.lower() in result_columns
            else col(f"_{index}").alias(name)
        )
        for index, name in enumerate(original.columns)
    ]
    original_names = {name.lower() for name in original.columns}
    return df.select(
        *restored_columns,
        *(name for name in result_columns if name not in original_names),
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Stash the original columns and add `doc_id`, `fingerprint` and `text`."""
    return stash_columns(
        docs,
        doc_id=col("doc_id").cast("long"),
        fingerprint=xxhash64("text"),
        text=col("text"),
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `text`."""
    return with_row_key(docs).select(*ROW_KEY, "text")


def _flag_candidate_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a `suspect` flag from a Bloom filter of `keys`. False positives are possible; false negatives are not."""
    word_index = expr(
        f"pmod(shiftright(xxhash64(doc_id, fingerprint), 12), {_SIEVE_WORDS}) AS word"
    )
    first_mask, second_mask = (
        f"shiftleft(1L, int(shiftright(xxhash64(doc_id, fingerprint), {shift}) & 63))"
        for shift in (0, 6)
    )
    bloom_filter = keys.groupBy(word_index).agg(
        expr(f"bit_or({first_mask} | {second_mask}) AS bits")
    )
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "word", "left")
    return joined.selectExpr(
        *df.columns,
        f"({first_mask} | {second_mask}) & ~zeroifnull(bits) = 0 AS suspect",
    )


def exclude_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join documents on row key against `keys`, a materialized table. Only Bloom filter matches are shuffled."""
    flagged = _flag_candidate_rows(with_row_key(docs), keys)
    # Use a left join and a null check, because Spark would push an anti join below the Bloom filter.
    excluded_keys = keys.select(*ROW_KEY, lit(True).alias("listed"))
    false_positives = lookup_join(
        flagged.filter("suspect"), excluded_keys, ROW_KEY, match_nulls=True
    ).filter("listed IS NULL")
    return restore_columns(flagged.filter("NOT suspect"), docs).union(
        restore_columns(false_positives, docs)
    )


def select_representatives(
    df: DataFrame, group_key: str, *shared_columns: str
) -> DataFrame:
    """Deduplicate by `group_key`, returning the minimum row key, the row count (`copies`) and `shared_columns`.

    `repeated` indicates whether the selected row key itself occurs more than once.
    """
    shared_aggs = [first(name).alias(name) for name in shared_columns]
    sort_key = struct(
        isnull("doc_id").alias("unnamed"),
        *ROW_KEY,
        (col("copies") > 1).alias("repeated"),
    )
    return (
        df.groupBy(group_key, *ROW_KEY)
        .agg(count("*").alias("copies"), *shared_aggs)
        .groupBy(group_key)
        .agg(
            F.min(sort_key).alias("least"),
            F.sum("copies").alias("copies"),
            *shared_aggs,
        )
        .select(
            group_key,
            "least.doc_id",
            "least.fingerprint",
            "least.repeated",
            "copies",
            *shared_columns,
        )
    )


def with_representative_text(
    docs: DataFrame, representatives: DataFrame, *, few: bool = False
) -> DataFrame:
    """Join `text` onto `representatives`, a materialized table.

    Texts are shuffled at most once. Set `few` when only a small fraction is needed, to prefilter with a Bloom filter.
    """
    texts = (
        _flag_candidate_rows(keyed_texts(docs), representatives).filter("suspect")
        if few
        else keyed_texts(docs)
    )
    unique_matches = lookup_join(
        texts,
        representatives.filter("NOT repeated"),
        ROW_KEY,
        match_nulls=True,
        how="inner",
    )
    if representatives.filter("repeated").isEmpty():
        return unique_matches
    duplicate_matches = lookup_join(
        texts,
        representatives.filter("repeated"),
        ROW_KEY,
        match_nulls=True,
        how="inner",
    )
    return unique_matches.unionByName(duplicate_matches.dropDuplicates(ROW_KEY))
