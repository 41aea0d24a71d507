"""Mix sources to target weights, meeting each source's token budget exactly where document lengths allow.

Each source is repeated for as many full epochs as fit into its target. The remainder is a subset-sum problem,
solved on document counts per length rather than on individual documents. The solution gives a quota for each
stratum (source and length), and a seeded random draw selects the documents. This reduces to one cutoff per
stratum, so the full documents only need a lookup join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.measures import flag
from tillhouse.llm.rows import restore_columns, stash_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import repartition_by_row_count, materialize

# Tokens of each budget reserved for the knapsack solver. The rest is allocated proportionally across lengths.
_KNAPSACK_TOKENS = 1 << 16

# Each stratum is split by draw into 2**10 buckets (the `lot` column), so only one bucket has to be sorted.
_DRAW_BUCKET_BITS = 10

# Broadcast the targets and cutoffs up to this size to avoid shuffling the documents.
_BROADCAST_BYTES = 64 << 20

_STRATUM_KEY = ["source", "size"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(weights, source_index % len(cycle)))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and the number of `copies` to include.

    The budget is `share` of the total size, split by `weights` (source, weight). A target is capped at `max_epochs`
    times its source's size, and the excess is redistributed by weight. The same rows and seed give the same mix.

    Null is treated as a regular source. Sources without a positive weight get nothing, and duplicate weights are
    summed. A null or negative size counts as 0; such documents are only included in full epochs. Rows with null
    or duplicate ids are separate documents; if their source and size also match, their input position determines
    their draw. Empty input returns no rows. Columns with the four new names are overwritten; others are preserved.
    """
    plan = _build_mix_plan(docs, weights, size, share, max_epochs, seed)
    return restore_columns(plan, docs, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0
) -> DataFrame:
    """Return each document with its original columns, repeated by the `copies` that `plan_mix` assigns it."""
    plan = _build_mix_plan(docs, weights, size, share, max_epochs, seed)
    return restore_columns(
        plan.withColumn("copy", explode(array_repeat(lit(True), "copies"))), docs
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    doc_count = docs.count()
    docs_with_draws, draws = _assign_draws(docs, doc_count, size, seed)
    draws = draws.select(
        *_STRATUM_KEY, "draw", shiftright("draw", 64 - _DRAW_BUCKET_BITS).alias("lot")
    )
    buckets = materialize(
        repartition_by_row_count(
            draws.groupBy(*_STRATUM_KEY, "lot").agg(count("*").alias("documents")),
            doc_count,
        )
    )
    strata = buckets.groupBy(*_STRATUM_KEY).agg(F.sum("documents").alias("documents"))

    targets = _compute_targets(strata, weights, share, max_epochs)
    cutoffs = materialize(
        repartition_by_row_count(
            _compute_cutoffs(draws, buckets, _compute_quotas(strata, targets, seed)),
            buckets.count(),
        )
    )
    docs_with_cutoffs = _join_lookup_table(
        _join_lookup_table(docs_with_draws, targets, ["source"]), cutoffs, _STRATUM_KEY
    )
    return docs_with_cutoffs.withColumn(
        "copies", col("epochs") + flag(col("draw") <= col("cutoff"))
    )


def _assign_draws(
    docs: DataFrame, doc_count: int, size: Column, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with `source`, `size` and a random `draw`, and a materialized table of those columns.

    The draw is a hash of the id, so it is stable across scans. Rows with duplicate ids are disambiguated by
    position, which is non-deterministic, so the input is materialized if there are any.
    """
    id_hash = xxhash64(lit(seed), "doc_id")
    docs_with_draws = stash_columns(
        docs,
        source=col("source"),
        size=greatest(size.cast("long"), lit(0)),
        draw=id_hash,
    )
    draws = materialize(
        repartition_by_row_count(
            docs_with_draws.groupBy(*_STRATUM_KEY, "draw").count(), doc_count
        )
    )
    duplicate_draws = draws.filter("count > 1")
    if duplicate_draws.isEmpty():
        return docs_with_draws, draws
    unique_draw = expr(
        "if(count > 1, xxhash64(draw, monotonically_increasing_id()), draw)"
    )
    materialized = materialize(
        _join_lookup_table(docs_with_draws, duplicate_draws, [*_STRATUM_KEY, "draw"])
        .withColumn("draw", unique_draw)
        .drop("count")
    )
    return materialized, materialized


def _join_lookup_table(
    docs: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    lookup_bytes = (
        lookup.agg(F.sum(zeroifnull(octet_length("source")) + 64)).first()[0] or 0
    )
    return lookup_join(
        docs,
        broadcast(lookup) if lookup_bytes <= _BROADCAST_BYTES else lookup,
        on,
        match_nulls=True,
    )


def _compute_targets(
    strata: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size`, its `target`, and the number of full `epochs` that fit into the target."""
    source_sizes = strata.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        lookup_join(source_sizes, source_weights, ["source"], match_nulls=True)
    )
    weight = greatest("weight", lit(0.0))
    max_target = max_epochs * col("source_size")

    # Capping some sources raises the others' targets, so iterate until no more sources are capped.
    allocation, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = allocation > max_target
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_target)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        allocation = (
            (share * total_size - (capped_size or 0)) * weight / uncapped_weight
        )
        prev_capped_count = capped_count

    target = least(allocation, max_target.cast("double"))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _compute_quotas(strata: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute each stratum's `quota`: the number of documents to sample on top of the full epochs.

    Each task holds one source's distinct lengths. A source with n tokens has at most sqrt(2n) of them.
    """

    def fit_source_budget(source_strata: pa.Table) -> pa.Table:
        source_strata = source_strata.sort_by("size")
        lengths, counts, budgets = (
            source_strata[name].to_numpy() for name in ("size", "documents", "budget")
        )
        quotas = fit_budget(
            lengths, counts, int(budgets[0]), np.random.default_rng(seed)
        )
        return (
            source_strata.select(_STRATUM_KEY)
            .append_column("quota", pa.array(quotas))
            .filter(quotas > 0)
        )

    budgets = targets.selectExpr(
        "source", "bigint(round(target)) - epochs * source_size AS budget"
    ).filter("budget > 0")
    budgeted_strata = lookup_join(
        strata.filter("size > 0"), budgets, ["source"], match_nulls=True, how="inner"
    )
    return budgeted_strata.groupBy("source").applyInArrow(
        fit_source_budget,
        budgeted_strata.selectExpr(*_STRATUM_KEY, "documents AS quota").schema.toDDL(),
    )


def _compute_cutoffs(
    draws: DataFrame, buckets: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Compute each stratum's `cutoff`: the draw of the last document within the quota."""
    running_total = F.sum("documents").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("lot")
    )
    cutoff_buckets = (
        lookup_join(buckets, quotas, _STRATUM_KEY, match_nulls=True, how="inner")
        .withColumn("place", col("quota") - running_total + col("documents"))
        .filter("place BETWEEN 1 AND documents")
    )
    return (
        lookup_join(
            draws, cutoff_buckets, [*_STRATUM_KEY, "lot"], match_nulls=True, how="inner"
        )
        .withColumn(
            "number",
            row_number().over(Window.partitionBy(*_STRATUM_KEY).orderBy("draw")),
        )
        .filter("number = place")
        .select(*_STRATUM_KEY, col("draw").alias("cutoff"))
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to select, up to `counts`, so their lengths sum to `budget`.

    Most of a large budget is allocated proportionally, which preserves the source's document length
    distribution. A bounded knapsack then fills the remainder exactly, or as closely as possible.
    """
    expected = counts * min(
        1.0, max(budget - _KNAPSACK_TOKENS, 0) / int(lengths @ counts)
    )
    quotas = np.floor(expected).astype(np.int64)
    remaining = budget - int(lengths @ quotas)
    fractional = np.flatnonzero(expected > quotas)
    for length_index in fractional[
        np.argsort(rng.random(len(fractional)) / (expected - quotas)[fractional])
    ]:
        if remaining - lengths[length_index] >= _KNAPSACK_TOKENS:
            quotas[length_index] += 1
            remaining -= int(lengths[length_index])
    return quotas + _solve_knapsack(lengths, counts - quotas, remaining, rng)


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts per length whose token total is closest to `budget`. Ties go to the smaller total."""
    items = list(_binary_split_counts(np.minimum(counts, 2 * budget // lengths)))
    rng.shuffle(items)
    reachable = np.zeros(2 * budget + 1, dtype=bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), dtype=np.int32)
    for item_index, (length_index, doc_count) in enumerate(items):
        if reachable[budget]:
            break
        tokens = int(lengths[length_index]) * doc_count
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros_like(counts)
    while remaining:
        length_index, doc_count = items[last_item[remaining]]
        quotas[length_index] += doc_count
        remaining -= lengths[length_index] * doc_count
    return quotas


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... and a remainder, so that any smaller count is a sum of these parts."""
    for length_index, remaining in enumerate(counts.tolist()):
        part_size = 1
        while remaining > 0:
            yield length_index, min(part_size, remaining)
            remaining = remaining - part_size
            part_size = 2 * part_size
