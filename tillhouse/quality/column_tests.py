"""Column tests: five kinds of single-column assertion, each with error or warning severity.

All five reduce to counting values. A test's predicate selects candidate values; a candidate fails if
its count exceeds the test's threshold and, for a foreign key, it is missing from the parent table. Any
number of tests therefore needs one scan per table, one shuffle and no join. Map-side aggregation handles
skew, such as one value filling a third of a table.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import with_exists_flag
from tillhouse.quality.rules import Bound, outside

ReadTable = Callable[[str], DataFrame]


@dataclass(frozen=True)
class ColumnTest:
    """An assertion on one column. For a foreign key, `parent` is the referenced table and column."""

    kind: str
    column: str
    suspects: Callable[[Column], Column]
    tolerated: int = 0
    parent: tuple[str, str] | None = None
    counts_values: bool = False
    severity: str = "error"


TestsByTable = Mapping[str, Sequence[ColumnTest]]


def not_null(*columns: str) -> list[ColumnTest]:
    """Create tests that count one failure per null."""
    return [ColumnTest("not_null", column, isnull) for column in columns]


def unique(*columns: str) -> list[ColumnTest]:
    """Create tests that count one failure per duplicated value."""
    return [
        ColumnTest("unique", column, isnotnull, tolerated=1, counts_values=True)
        for column in columns
    ]


def accepted_values(column: str, allowed: Sequence[Any]) -> list[ColumnTest]:
    """Create a test that counts one failure per distinct value not in `allowed`."""
    return [
        ColumnTest(
            "accepted_values",
            column,
            lambda col: ~col.isin(*allowed),
            counts_values=True,
        )
    ]


def accepted_range(
    column: str, low: Bound, high: Bound = None, *, inclusive: bool = True
) -> list[ColumnTest]:
    """Create a test that counts one failure per out-of-range row."""
    return [
        ColumnTest(
            "accepted_range",
            column,
            lambda col: outside(col, low, high, inclusive=inclusive),
        )
    ]


def relationships(
    column: str, parent_table: str, parent_column: str | None = None
) -> list[ColumnTest]:
    """Create a test that counts one failure per row whose non-null foreign key is missing from the parent table."""
    return [
        ColumnTest(
            "relationships",
            column,
            isnotnull,
            parent=(parent_table, parent_column or column),
        )
    ]


def warn(tests: Iterable[ColumnTest]) -> list[ColumnTest]:
    """Return copies of the tests with warning severity, so failures are reported but non-blocking."""
    return [replace(test, severity="warn") for test in tests]


def _enumerate_tests(tests: TestsByTable) -> list[tuple[int, str, ColumnTest]]:
    flattened = [
        (model, test) for model, model_tests in tests.items() for test in model_tests
    ]
    return [
        (test_no, model, test)
        for test_no, (model, test) in enumerate(flattened, start=1)
    ]


def _count_failing_values(tests: TestsByTable, read_table: ReadTable) -> DataFrame:
    """Return one row per `test_no` and failing `value` (cast to string), with its `row_count`."""
    # Parent keys are tagged with the negated number of the test that references them.
    projections: dict[str, list[Column]] = {}
    for test_no, model, test in _enumerate_tests(tests):
        col = F.col(test.column)
        string_value = coalesce(col.cast("string"), lit(""))
        projections.setdefault(model, []).append(
            when(test.suspects(col), string_value).alias(str(test_no))
        )
        if test.parent:
            parent_table, parent_column = test.parent
            projections.setdefault(parent_table, []).append(
                F.col(parent_column).cast("string").alias(str(-test_no))
            )

    unpivoted_df = union_all(
        read_table(name).select(*columns).unpivot([], None, "sender", "value")
        for name, columns in projections.items()
    )
    thresholds = ", ".join(
        str(test.tolerated) for _, _, test in _enumerate_tests(tests)
    )
    return (
        unpivoted_df.filter("value IS NOT NULL")
        .selectExpr(
            "abs(int(sender)) AS test_no", "value", "int(sender) < 0 AS from_parent"
        )
        .groupBy("test_no", "value")
        .agg(count("*").alias("row_count"), bool_or("from_parent").alias("has_parent"))
        .filter(
            f"NOT has_parent AND row_count > element_at(array({thresholds}), test_no)"
        )
        .drop("has_parent")
    )


def _join_test_metadata(failures_df: DataFrame, tests: TestsByTable) -> DataFrame:
    return create_literal_df(
        failures_df.sparkSession,
        (
            {
                "test_no": test_no,
                "model": model,
                "column_name": test.column,
                "test": test.kind,
                "severity": test.severity,
                "counts_values": test.counts_values,
            }
            for test_no, model, test in _enumerate_tests(tests)
        ),
        "test_no int, model string, column_name string, test string, severity string, counts_values boolean",
    )


def run_column_tests(tests: TestsByTable, read_table: ReadTable) -> DataFrame:
    """Return one row per test with its `failures` count and `outcome` ('pass' or the test's severity)."""
    failures_df = _count_failing_values(tests, read_table)
    counts_df = failures_df.groupBy("test_no").agg(
        count("*").alias("bad_values"), F.sum("row_count").alias("bad_rows")
    )
    return (
        _join_test_metadata(failures_df, tests)
        .join(counts_df, "test_no", "left")
        .selectExpr(
            "model",
            "column_name",
            "test",
            "severity",
            "coalesce(if(counts_values, bad_values, bad_rows), 0) AS failures",
            "if(bad_rows IS NULL, 'pass', severity) AS outcome",
        )
    )


def get_failing_values(tests: TestsByTable, read_table: ReadTable) -> DataFrame:
    """Return every value that fails a test, cast to string, with its row count."""
    failures_df = _count_failing_values(tests, read_table)
    metadata_df = _join_test_metadata(failures_df, tests)
    return failures_df.join(broadcast(metadata_df), "test_no").selectExpr(
        "model",
        "column_name",
        "test",
        "severity",
        "if(test = 'not_null', NULL, value) AS bad_value",
        "row_count",
    )


def with_failed_rules(
    df: DataFrame,
    tests: Sequence[ColumnTest],
    read_table: ReadTable,
    rule_names: Mapping[str, str],
) -> DataFrame:
    """Add `broken_rules`: the sorted, comma-separated rule names of the columns that fail a blocking test.

    `rule_names` maps each column to check to the name it is reported under. Uniqueness tests are
    skipped because they cannot be evaluated on a single row.
    """
    input_columns = df.columns
    conditions_by_rule: dict[str, list[Column]] = {}
    for i, test in enumerate(tests):
        if test.severity != "error" or test.tolerated or test.column not in rule_names:
            continue
        is_invalid = test.suspects(F.col(test.column))
        if test.parent:
            parent_table, parent_column = test.parent
            parent_keys_df = (
                read_table(parent_table)
                .select(F.col(parent_column).alias(test.column))
                .distinct()
            )
            df = with_exists_flag(df, parent_keys_df, test.column, f"_has_parent_{i}")
            is_invalid &= ~F.col(f"_has_parent_{i}")
        conditions_by_rule.setdefault(rule_names[test.column], []).append(is_invalid)
    failed_rules = (
        when(reduce(or_, conditions_by_rule[name]), name)
        for name in sorted(conditions_by_rule)
    )
    return df.select(
        *input_columns, concat_ws(",", *failed_rules).alias("broken_rules")
    )
