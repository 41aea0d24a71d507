"""Data quality rules and their evaluation.

A suite is a sequence of rules, numbered from 1. Bounds are inclusive, string comparisons are exact, and all
rules except `not_null` and `row_count` ignore nulls.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.documents import to_json_scalar
from tillhouse.functions.measures import exact_mean, flag
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import split_by_key_filter

WHOLE_TABLE = "N/A"
SAMPLE_SIZE = 20

_RESULT_TYPES = {"unexpected": "bigint", "observed": "double", "observed_date": "date"}

Bound = float | date | Column | None


@dataclass(frozen=True)
class Rule:
    """Base rule that passes if its column exists. Subclasses add further checks."""

    kind: str
    column: str
    parameters: Mapping[str, Any]

    def findings(self, values: Column) -> dict[str, Column]:
        """Return aggregate expressions for `success` and any observed metrics."""
        return {"success": lit(True)}


def _expect_no_violations(violation_count: Column) -> dict[str, Column]:
    return {"success": violation_count == 0, "unexpected": violation_count}


@dataclass(frozen=True)
class RowRule(Rule):
    """Passes if no row's value matches the `offends` predicate."""

    offends: Callable[[Column], Column]

    def findings(self, values: Column) -> dict[str, Column]:
        return _expect_no_violations(count_if(self.offends(values)))


@dataclass(frozen=True)
class UniqueRule(Rule):
    """Passes if there are no duplicates. `findings` aggregates the output of `find_duplicate_values`, not the table."""

    def findings(self, values: Column) -> dict[str, Column]:
        return _expect_no_violations(coalesce(F.sum("sharing_rows"), lit(0)))


@dataclass(frozen=True)
class CoverageRule(Rule):
    """Passes if each of the listed values occurs at least once."""

    def findings(self, values: Column) -> dict[str, Column]:
        missing_flags = (
            flag(count_if(values == required) == 0)
            for required in self.parameters["value_set"]
        )
        return _expect_no_violations(sum(missing_flags, lit(0)))


@dataclass(frozen=True)
class StatisticRule(Rule):
    """Passes if a statistic is non-null and lies within the bounds."""

    statistic: Callable[[Column], Column]
    reported_as: str = "observed"

    def findings(self, values: Column) -> dict[str, Column]:
        observed = self.statistic(values)
        return {
            "success": observed.isNotNull() & ~outside(observed, **self.parameters),
            self.reported_as: observed,
        }


def outside(
    values: Column,
    min_value: Bound = None,
    max_value: Bound = None,
    *,
    inclusive: bool = True,
) -> Column:
    """Return whether a value is out of range, or null for a null value."""
    out_of_range = lit(False)
    if min_value is not None:
        out_of_range |= values < min_value if inclusive else values <= min_value
    if max_value is not None:
        out_of_range |= values > max_value if inclusive else values >= max_value
    return out_of_range


def _bounds(min_value: Bound, max_value: Bound) -> dict[str, Bound]:
    return {"min_value": min_value, "max_value": max_value}


def exists(column: str) -> Rule:
    """The table must have the column."""
    return Rule("exists", column, {})


def not_null(column: str) -> Rule:
    """The column must not contain nulls."""
    return RowRule("not_null", column, {}, isnull)


def unique(column: str) -> Rule:
    """Values must be unique; every row with a duplicated value counts as a violation."""
    return UniqueRule("unique", column, {})


def in_set(column: str, allowed: Sequence[Any]) -> Rule:
    """Every value must be in the allowed set."""
    return RowRule(
        "in_set", column, {"value_set": allowed}, lambda values: ~values.isin(*allowed)
    )


def between(column: str, min_value: Bound, max_value: Bound) -> Rule:
    """Every number or date must lie within the bounds."""
    return RowRule(
        "between",
        column,
        _bounds(min_value, max_value),
        lambda values: outside(values, min_value, max_value),
    )


def regex(column: str, pattern: str) -> Rule:
    """The entire string must match the pattern."""
    return RowRule(
        "regex",
        column,
        {"regex": pattern},
        lambda values: ~values.rlike(rf"\A(?:{pattern})\z"),
    )


def contains_set(column: str, required: Sequence[Any]) -> Rule:
    """Each required value must occur at least once."""
    return CoverageRule("contains_set", column, {"value_set": required})


def row_count(min_value: Bound, max_value: Bound) -> Rule:
    """The number of rows must lie within the bounds."""
    return StatisticRule(
        "row_count", WHOLE_TABLE, _bounds(min_value, max_value), lambda _: count("*")
    )


def mean(column: str, min_value: Bound, max_value: Bound) -> Rule:
    """The mean must lie within the bounds."""
    return StatisticRule("mean", column, _bounds(min_value, max_value), exact_mean)


def stdev(column: str, min_value: Bound, max_value: Bound) -> Rule:
    """The sample standard deviation must lie within the bounds."""
    return StatisticRule("stdev", column, _bounds(min_value, max_value), stddev_samp)


def earliest(column: str, min_value: Bound, max_value: Bound) -> Rule:
    """The earliest date must lie within the bounds (a history depth check)."""
    return StatisticRule(
        "earliest", column, _bounds(min_value, max_value), F.min, "observed_date"
    )


def latest(column: str, min_value: Bound, max_value: Bound = None) -> Rule:
    """The latest date must lie within the bounds (a freshness check)."""
    return StatisticRule(
        "latest", column, _bounds(min_value, max_value), F.max, "observed_date"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value, with its row count as `sharing_rows`."""
    value_counts = (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("sharing_rows"))
    )
    return value_counts.filter("sharing_rows > 1")


def _filter_duplicate_candidates(materialized_df: DataFrame, column: str) -> DataFrame:
    """Return non-null values that may be duplicates. Strings are prefiltered by hash, which is cheaper to shuffle."""
    values = materialized_df.select(column).filter(isnotnull(column))
    if values.dtypes != [(column, "string")]:
        return values
    hashed = values.withColumn("_hash", xxhash64(column))
    candidates, _ = split_by_key_filter(
        hashed, find_duplicate_values(hashed, "_hash"), ["_hash"]
    )
    return candidates


def _is_applicable(rule: Rule, df: DataFrame) -> bool:
    return rule.column == WHOLE_TABLE or rule.column in df.columns


def select_checked_columns(df: DataFrame, suite: Sequence[Rule]) -> DataFrame:
    """Select only the columns that the suite checks."""
    return df.select(
        *(name for name in df.columns if any(rule.column == name for rule in suite))
    )


def evaluate_suite(
    df: DataFrame, suite: Sequence[Rule], *, is_written: bool = False
) -> DataFrame:
    """Return one row per rule with `rule_no`, `rule`, `column_name`, `success` and the observed metrics.

    All rules share one aggregation, which shuffles a single row per task; only a uniqueness rule needs
    a separate pass over its column. A rule on a missing column fails without affecting the others.
    If `df` is materialized (`is_written`), uniqueness checks read a string column twice, so that only values
    with duplicate hashes are shuffled.
    """

    def build_report_row(rule_no: int, rule: Rule) -> Column:
        findings = (
            rule.findings(col(rule.column))
            if _is_applicable(rule, df)
            else {"success": lit(False)}
        )
        return struct(
            lit(rule_no).alias("rule_no"),
            lit(rule.kind).alias("rule"),
            lit(rule.column).alias("column_name"),
            findings["success"].alias("success"),
            *(
                lit(findings.get(name)).cast(sql_type).alias(name)
                for name, sql_type in _RESULT_TYPES.items()
            ),
        )

    def build_report(source: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
        rows = array(
            *(build_report_row(rule_no, rule) for rule_no, rule in rules.items())
        )
        return source.agg(rows.alias("rows")).select(inline("rows"))

    single_pass_rules, reports = {}, []
    for rule_no, rule in enumerate(suite, start=1):
        if isinstance(rule, UniqueRule) and _is_applicable(rule, df):
            candidates = (
                _filter_duplicate_candidates(df, rule.column) if is_written else df
            )
            reports.append(
                build_report(
                    find_duplicate_values(candidates, rule.column), {rule_no: rule}
                )
            )
        else:
            single_pass_rules[rule_no] = rule
    if single_pass_rules:
        reports.append(build_report(df, single_pass_rules))
    return union_all(reports)


def sample_failing_values(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """Return `sample`, a JSON array of up to 20 failing values, for each `rule_no` with failing rows.

    Each task emits at most that many values per rule, regardless of how many rows fail.
    """
    applicable_rules = {
        rule_no: rule for rule_no, rule in rules.items() if _is_applicable(rule, df)
    }
    candidates = [df.filter("false").selectExpr("0 AS rule_no", "'' AS value")]
    failing_value_columns = [
        when(rule.offends(col(rule.column)), to_json_scalar(col(rule.column))).alias(
            str(rule_no)
        )
        for rule_no, rule in applicable_rules.items()
        if isinstance(rule, RowRule)
    ]
    if failing_value_columns:
        unpivoted = (
            df.select(*failing_value_columns)
            .unpivot([], None, "rule_no", "value")
            .filter("value IS NOT NULL")
        )
        candidates.append(unpivoted.selectExpr("int(rule_no) AS rule_no", "value"))
    for rule_no, rule in applicable_rules.items():
        if isinstance(rule, UniqueRule):
            copies = array_repeat(
                to_json_scalar(col(rule.column)),
                expr(f"int(least(sharing_rows, {SAMPLE_SIZE}))"),
            )
            duplicates = find_duplicate_values(df, rule.column)
            candidates.append(
                duplicates.select(
                    lit(rule_no).alias("rule_no"), explode(copies).alias("value")
                )
            )

    row_number = F.row_number().over(Window.partitionBy("rule_no").orderBy("value"))
    sampled = (
        union_all(candidates)
        .withColumn("place", row_number)
        .filter(col("place") <= SAMPLE_SIZE)
    )
    json_array = expr("'[' || array_join(sort_array(collect_list(value)), ',') || ']'")
    return sampled.groupBy("rule_no").agg(json_array.alias("sample"))
