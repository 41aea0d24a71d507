"""Backfill staging rule results for every past load without rebuilding staging for each day.

A record version is valid from the first load that includes it until the load that supersedes it. Each rule's metric
is therefore a running sum of the deltas at the start and end of those validity intervals. Cost scales with the
number of versions rather than versions times days, and every window partition has at most one row per day.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.load_times import first_load_day
from tillhouse.functions.measures import flag
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import union_all
from tillhouse.operators.history import with_version_end
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.scratch import materialize, scratch_scope
from tillhouse.quality.rules import RowRule, Rule, UniqueRule, outside
from tillhouse.quality.suites import build_staging_suites
from tillhouse.sources.feeds import Feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import STAGING_VIEWS, Staging


def backfill_history(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Overwrite `validation_history` with the result of every staging rule at every load, and return it.

    Loads range from the first that includes any raw row to the first that includes all of them, even those with
    no new data. `failing_since` is the first day of a rule's current streak of failures.
    """
    table = warehouse.table("staging", "validation_history")
    suites = build_staging_suites(col("load_day"))
    ingestion_times = union_all(
        staging.raw(feed).select("ingested_at") for feed in STAGING_VIEWS.values()
    )
    all_days = sequence(
        first_load_day(F.min("ingested_at")), first_load_day(F.max("ingested_at"))
    )
    with scratch_scope(staging.spark):
        load_days = materialize(
            ingestion_times.agg(all_days.alias("days")).select(
                explode("days").alias("load_day")
            )
        )

        def build_table_history(name: str) -> DataFrame:
            results = _evaluate_suite_per_load(
                staging, STAGING_VIEWS[name], suites[name], load_days
            )
            return results.select(
                "load_day", lit(name).alias("source_table"), *results.columns[1:]
            )

        table.replace(
            union_all(
                map_concurrently(staging.spark, suites, build_table_history).values()
            )
        )
    return table.read()


def _evaluate_suite_per_load(
    staging: Staging, feed: Feed, suite: Sequence[Rule], load_days: DataFrame
) -> DataFrame:
    key = feed.key.name
    versions = staging.versions(feed, [rule.column for rule in suite])
    dated_versions = versions.withColumn("since", first_load_day(col("ingested_at")))
    intervals = materialize(
        with_version_end(
            get_latest_per_key(dated_versions, [key, "since"], ["ingested_at"]),
            key,
            "since",
            "until",
        )
    )

    date_spine = load_days.selectExpr(
        "load_day",
        f"explode(sequence(1, {len(suite)})) AS rule_no",
        "date(NULL) AS date",
        "true AS is_load",
    )
    running_window = Window.partitionBy("rule_no").orderBy("load_day")
    last_success = F.max(when(col("success"), col("load_day"))).over(running_window)
    first_failure = coalesce(
        date_add(last_success, 1), F.min("load_day").over(running_window)
    )
    return (
        union_all([date_spine, *_steps(intervals, key, suite, load_days)])
        .groupBy("rule_no", "load_day")
        .agg(
            *(F.sum(name).alias(name) for name in ("count", "amount")),
            *(F.max(name).alias(name) for name in ("date", "is_load")),
        )
        .filter("is_load")
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(running_window))
                for name in ("count", "amount")
            }
        )
        .withColumn(
            "verdict", get(array(*map(_rule_result, suite)), col("rule_no") - 1)
        )
        .select("load_day", "rule_no", "verdict.*")
        .withColumn("failing_since", when(~col("success"), first_failure))
    )


def _intervals_to_deltas(intervals: DataFrame) -> DataFrame:
    """Emit a row with `sign` 1 on the `load_day` each interval starts, and one with -1 on the day it ends, if any."""
    return intervals.selectExpr(
        "*", "stack(2, since, 1, until, -1) AS (load_day, sign)"
    ).filter("load_day IS NOT NULL")


def _steps(
    intervals: DataFrame, key: str, suite: Sequence[Rule], load_days: DataFrame
) -> Iterator[DataFrame]:
    """Yield `count` and `amount` deltas, or candidates for the latest `date`, by `rule_no` and `load_day`."""
    contributions = array(
        *(
            _row_contribution(rule_no, rule)
            for rule_no, rule in enumerate(suite, start=1)
        )
    )
    evaluated = (
        _split_intervals_at_dates(intervals)
        .withColumn("load_day", col("since"))
        .select("since", "until", inline(contributions))
    )
    deltas = _intervals_to_deltas(evaluated.filter("count > 0"))
    yield deltas.selectExpr(
        "rule_no", "load_day", "sign AS count", "sign * amount AS amount"
    )

    for rule_no, rule in enumerate(suite, start=1):
        # Staging deduplicates by key, so the key column is always unique.
        if isinstance(rule, UniqueRule) and rule.column != key:
            duplicate_delta = "if(holders > 1, holders, 0) - if(holders - gained > 1, holders - gained, 0) AS count"
            yield _running_value_counts(intervals, rule.column).selectExpr(
                f"{rule_no} AS rule_no", "load_day", duplicate_delta
            )
        elif rule.kind == "latest":
            last_day = coalesce(
                date_sub("next_change", 1), load_days.select(F.max("load_day")).scalar()
            )
            yield (
                with_version_end(
                    _running_value_counts(intervals, rule.column),
                    rule.column,
                    "load_day",
                    "next_change",
                )
                .filter("holders > 0")
                .groupBy("load_day", "next_change")
                .agg(F.max(rule.column).alias("date"))
                .withColumn("days", sequence("load_day", last_day))
                .selectExpr(
                    f"{rule_no} AS rule_no", "explode(days) AS load_day", "date"
                )
            )


def _split_intervals_at_dates(intervals: DataFrame) -> DataFrame:
    """Split each interval at the row's date values so that the parts are evaluated separately.

    A future date is a violation only until the load day reaches it.
    """
    for name, sql_type in intervals.drop("since", "until").dtypes:
        if sql_type == "date":
            split_date = f"least(greatest({name}, since), until)"
            split_expr = (
                f"stack(2, since, {split_date}, {split_date}, until) AS (since, until)"
            )
            intervals = intervals.selectExpr(
                "* EXCEPT (since, until)", split_expr
            ).filter("since IS DISTINCT FROM until")
    return intervals


def _row_contribution(rule_no: int, rule: Rule) -> Column:
    """Return a struct with one row's contribution to a rule's `count` and `amount`."""
    is_counted = lit(rule.kind == "row_count")
    amount = lit(0)
    if isinstance(rule, RowRule):
        is_counted = rule.offends(col(rule.column))
    elif rule.kind == "mean":
        is_counted = isnotnull(rule.column)
        amount = col(rule.column)
    return struct(
        lit(rule_no).alias("rule_no"),
        flag(is_counted).alias("count"),
        amount.alias("amount"),
    )


def _running_value_counts(intervals: DataFrame, column: str) -> DataFrame:
    """Return the net row count change (`gained`) and running count (`holders`) per value and `load_day` with deltas."""
    deltas = _intervals_to_deltas(intervals.filter(isnotnull(column)))
    daily_deltas = deltas.groupBy(column, "load_day").agg(F.sum("sign").alias("gained"))
    return daily_deltas.withColumn(
        "holders", F.sum("gained").over(Window.partitionBy(column).orderBy("load_day"))
    )


def _rule_result(rule: Rule) -> Column:
    """Build a rule's result struct from the day's `count`, `amount` and `date`."""
    count, null = col("count"), lit(None)
    unexpected = null
    observed = null
    observed_date = null
    success = lit(True)
    if isinstance(rule, RowRule | UniqueRule):
        unexpected, success = count, count == 0
    elif rule.kind in ("row_count", "mean"):
        observed = (
            count
            if rule.kind == "row_count"
            else try_divide(col("amount").cast("double"), count)
        )
        success = observed.isNotNull() & ~outside(observed, **rule.parameters)
    elif rule.kind == "latest":
        observed_date = col("date")
        success = observed_date.isNotNull() & ~outside(observed_date, **rule.parameters)
    elif rule.kind != "exists":
        raise NotImplementedError(
            f"The history of a {rule.kind} rule cannot be worked out from running sums."
        )
    return struct(
        lit(rule.kind).alias("rule"),
        lit(rule.column).alias("column_name"),
        success.alias("success"),
        unexpected.cast("bigint").alias("unexpected"),
        observed.cast("double").alias("observed"),
        observed_date.cast("date").alias("observed_date"),
    )
