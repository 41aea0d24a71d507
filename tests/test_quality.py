"""Test data quality rules, checkpoints, the quarantine table, column tests and monitoring."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.builders import build_valid_rows, create_df, order_row, build_staging, values
from tests.comparison import run_sql
from tests.stops import Stopped, stop_before_writing
from tillhouse.definitions import get_standalone_sql
from tillhouse.quality import column_tests, rules
from tillhouse.quality.checkpoints import (
    CheckpointFailed,
    read_quarantine,
    run_checkpoint,
)
from tillhouse.quality.declared_tests import TESTS_BY_LAYER
from tillhouse.quality.monitoring import (
    ReconciliationSpec,
    check_delivery_volumes,
    reconcile,
)
from tillhouse.quality.queries import quarantine_log
from tillhouse.quality.suites import months_before, build_suites
from tillhouse.quality.triage import validate_orders
from tillhouse.sources.feeds import ORDERS
from tillhouse.staging.layer import Staging

TODAY = date(2025, 6, 30)


def test_evaluates_each_rule_type_on_one_table(spark):
    df = create_df(
        spark, [(1, "a"), (1, "a\n"), (4, None), (None, "")], "number int, text string"
    )
    expected = [
        (rules.exists("number"), True, None, None),
        (rules.not_null("missing"), False, None, None),
        (rules.not_null("text"), False, 1, None),
        (rules.unique("number"), False, 2, None),
        (rules.unique("text"), True, 0, None),
        (rules.between("number", 1, 4), True, 0, None),
        (rules.in_set("text", ["a"]), False, 2, None),
        (rules.regex("text", "^a$"), False, 2, None),
        (rules.contains_set("text", ["a", "b", "c"]), False, 2, None),
        (rules.row_count(4, None), True, None, 4.0),
        (rules.mean("number", 0, 1.9), False, None, 2.0),
        (rules.stdev("number", 1, 2), True, None, pytest.approx(3**0.5)),
    ]
    report = rules.evaluate_suite(df, [rule for rule, *_ in expected])
    actual = values(report, "rule_no", "success", "unexpected", "observed")
    assert actual == [
        (rule_no, *result) for rule_no, (_, *result) in enumerate(expected, start=1)
    ]


def test_aggregate_rule_fails_on_all_null_column(spark):
    report = rules.evaluate_suite(
        create_df(spark, [(None,)], "day date"), [rules.latest("day", TODAY)]
    )
    assert values(report, "success", "observed_date") == [(False, None)]


def test_declared_check_counts():
    assert [len(suite) for suite in build_suites(TODAY).values()] == [
        9,
        5,
        9,
        5,
        12,
        8,
        20,
    ]
    assert [sum(map(len, tests.values())) for tests in TESTS_BY_LAYER.values()] == [
        33,
        35,
        61,
    ]


def test_months_before_handles_year_boundaries_and_short_months():
    assert months_before(date(2025, 3, 15), 6) == date(2024, 9, 15)
    assert months_before(date(2024, 8, 31), 6) == date(2024, 2, 29)


def test_checkpoint_quarantines_failed_rules_once_per_run(spark, warehouse):
    def run_and_get_failures(run_date, run_id, **options):
        results = run_checkpoint(
            warehouse, "staging_checkpoint", staging.view, run_date, run_id, **options
        )
        return values(
            results.filter("NOT checkpoint_success"), "source_table", "quarantined_rows"
        )

    staging = build_staging(spark, build_valid_rows(TODAY))
    tomorrow = TODAY + timedelta(days=1)
    assert run_and_get_failures(TODAY, "fresh") == []
    assert read_quarantine(warehouse).isEmpty()

    with stop_before_writing("quarantine_log"), pytest.raises(Stopped):
        run_and_get_failures(tomorrow, "stale")
    expected_failures = [
        ("stg_customers", 0),
        ("stg_orders", 1),
        ("stg_products", 0),
        ("stg_returns", 1),
    ]
    assert (
        run_and_get_failures(tomorrow, "stale")
        == run_and_get_failures(tomorrow, "stale")
        == expected_failures
    )
    with pytest.raises(CheckpointFailed, match="2 rules"):
        run_and_get_failures(tomorrow, None, raise_on_failure=True)

    assert values(
        read_quarantine(warehouse), "source_table", "failed_expectation", "run_id"
    ) == [
        (table, "latest", run_id)
        for table in ("stg_orders", "stg_returns")
        for run_id in ("stale", "unknown")
    ]


def test_quarantine_logs_every_failed_rule_with_sample_violations(spark, awkward_dir):
    _, results = run_sql(get_standalone_sql("rule_results"), awkward_dir)
    failed = {
        (table, rule_no): result for table, rule_no, *result in results if not result[2]
    }
    logged = {
        (row.source_table, row.rule_no): row
        for row in quarantine_log(spark, awkward_dir).collect()
    }
    assert logged.keys() == failed.keys()

    for key, row in logged.items():
        rule, column, _, unexpected_count, *_ = failed[key]
        sample = json.loads(row.raw_record, parse_float=str, parse_int=str)
        details = json.loads(row.failure_details)
        assert (row.failed_expectation, row.failed_column, row.run_id) == (
            rule,
            column,
            "unknown",
        )
        assert details.keys() == {"kwargs", "result"}
        if rule not in ("not_null", "unique", "in_set", "between", "regex"):
            assert sample == []
            continue
        assert len(sample) == min(unexpected_count, 20)
        assert not Counter(sample) - count_violations(
            awkward_dir, row.source_table, column, rule, details["kwargs"]
        )


def count_violations(data_dir, table, column, rule, parameters):
    allowed = ", ".join(f"'{value}'" for value in parameters.get("value_set", ()))
    clause = {
        "not_null": f"WHERE {column} IS NULL",
        "unique": f"QUALIFY count({column}) OVER (PARTITION BY {column}) > 1",
        "in_set": f"WHERE {column} NOT IN ({allowed})",
        "between": f"WHERE {column} NOT BETWEEN {parameters.get('min_value')!r} AND {parameters.get('max_value')!r}",
        "regex": f"WHERE NOT regexp_full_match({column}, '{parameters.get('regex')}')",
    }[rule]
    _, rows = run_sql(
        f"SELECT {column}::TEXT FROM ({get_standalone_sql(table)}) {clause}", data_dir
    )
    return Counter(value for (value,) in rows)


def test_column_tests_report_failure_counts_and_severity(spark):
    tables = {
        "child": create_df(
            spark, [(0,), (0,), (0,), (2,), (7,), (None,), (None,)], "key int"
        ),
        "parent": create_df(spark, [(2,), (2,), (None,)], "id int"),
    }
    tests = [
        *column_tests.not_null("key"),
        *column_tests.unique("key"),
        *column_tests.accepted_values("key", [2]),
        *column_tests.accepted_range("key", 0, 7),
        *column_tests.warn(column_tests.relationships("key", "parent", "id")),
    ]
    assert values(
        column_tests.run_column_tests({"child": tests}, tables.get),
        "test",
        "failures",
        "outcome",
    ) == [
        ("accepted_range", 0, "pass"),
        ("accepted_values", 2, "error"),
        ("not_null", 2, "error"),
        ("relationships", 4, "warn"),
        ("unique", 1, "error"),
    ]


def test_union_of_accepted_and_quarantined_orders_equals_staged_orders(
    spark, warehouse, awkward_dir
):
    staging = Staging.over_folder(spark, awkward_dir)
    accepted, quarantined = validate_orders(warehouse, staging.view)
    assert not accepted.isEmpty() and not quarantined.isEmpty()
    assert values(accepted.union(quarantined.drop("broken_rules"))) == values(
        staging.view("stg_orders")
    )


def test_reconciliation_finds_missing_changed_and_surplus_rows(spark):
    tables = {
        "staged": create_df(
            spark,
            [(1, "a"), (2, None), (3, None), (4, "lost"), (None, "no id")],
            "key int, text string",
        ),
        "stored": create_df(
            spark,
            [(1, "a"), (1, "a"), (2, None), (3, ""), (5, "stray")],
            "key int, text string",
        ),
    }
    report = reconcile(
        tables.get, [ReconciliationSpec("staged", "stored", "key", ["text"])]
    )
    assert values(
        report, "staged_keys", "missing_keys", "differing_keys", "surplus_rows"
    ) == [(4, 1, 1, 2)]


def test_missing_deliveries_and_volume_anomalies_are_flagged(spark):
    volumes = {1: 4, 2: 4, 3: 1, 5: 9}
    rows = [
        order_row(f"o{index}", f"2025-01-0{day}")
        for day, count in volumes.items()
        for index in range(count)
    ]
    report = check_delivery_volumes(
        build_staging(spark, {ORDERS: rows}).raw, date(2025, 1, 6)
    )
    verdicts = [verdict for _, verdict in values(report, "load_day", "verdict")]
    assert verdicts == ["normal", "normal", "low", "missing", "high", "missing"]
