"""Run several validation suites as one pass/fail checkpoint and persist the results.

Every rule's result is appended to `validation_results`. Every failed rule also gets a row in
`quarantine_log`, with sample values and details for triage. Rows are never removed from the validated tables.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit

from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.quality.rules import Rule, evaluate_suite, sample_failing_values
from tillhouse.quality.suites import build_suites
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECKPOINTS = {
    "staging_checkpoint": (
        "stg_products",
        "stg_customers",
        "stg_orders",
        "stg_returns",
    ),
    "marts_checkpoint": ("fact_orders", "fact_returns", "wide_orders"),
}

QUARANTINE_SCHEMA = (
    "source_table string, rule_no int, failed_expectation string, failed_column string, "
    "raw_record string, failure_details string, run_id string"
)


class CheckpointFailed(Exception):
    """Raised after a checkpoint has recorded its failed rules, if `raise_on_failure` is set."""


def _get_quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("staging", "quarantine_log")


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the quarantine rows of all runs, or an empty DataFrame if no rule has ever failed."""
    table = _get_quarantine_table(warehouse)
    return (
        table.read()
        if table.exists()
        else create_literal_df(warehouse.spark, [], QUARANTINE_SCHEMA)
    )


def run_checkpoint(
    warehouse: Warehouse,
    checkpoint: str,
    read_table: Callable[[str], DataFrame],
    run_date: date,
    run_id: str | None = None,
    *,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Validate the checkpoint's tables as of `run_date`, record the results, and return a summary per table.

    `read_table` should return materialized tables, since each is read up to three times. Rerunning a
    checkpoint with the same `run_id` is idempotent.
    """
    spark = warehouse.spark
    suites = build_suites(run_date)
    results = warehouse.table("staging", "validation_results")
    quarantine = _get_quarantine_table(warehouse)
    write_id, run_id = f"{checkpoint} {run_id or uuid.uuid4()}", run_id or "unknown"

    def validate_table(name: str) -> DataFrame:
        metadata = {
            "source_table": name,
            "checkpoint": checkpoint,
            "run_date": run_date,
            "run_id": run_id,
        }
        rule_results_df = evaluate_suite(
            read_table(name), suites[name], is_written=True
        )
        return rule_results_df.withColumns(
            {key: lit(value) for key, value in metadata.items()}
        )

    if not results.has_run(write_id):
        results.append(
            union_all(
                map_concurrently(
                    spark, CHECKPOINTS[checkpoint], validate_table
                ).values()
            ),
            write_id,
        )
    report_df = results.written_by(write_id)

    failed_rules = report_df.filter("NOT success").collect()
    for failure in failed_rules:
        log.warning(
            "%s fails %s on %s", failure.source_table, failure.rule, failure.column_name
        )
    if not failed_rules:
        return _summarise_by_table(report_df, report_df.filter("false"))
    if not quarantine.has_run(write_id):
        quarantine.append(
            _build_quarantine_rows(spark, failed_rules, suites, read_table), write_id
        )
    if raise_on_failure:
        raise CheckpointFailed(f"{len(failed_rules)} rules of {checkpoint} failed.")
    return _summarise_by_table(report_df, quarantine.written_by(write_id))


def _build_quarantine_rows(
    spark: SparkSession,
    failed_rules: Sequence[Row],
    suites: Mapping[str, Sequence[Rule]],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    records, rules_by_table = [], {}
    for failure in failed_rules:
        rule = suites[failure.source_table][failure.rule_no - 1]
        rules_by_table.setdefault(failure.source_table, {})[failure.rule_no] = rule
        result = {
            name: failure[name] for name in ("unexpected", "observed", "observed_date")
        }
        details = {
            "kwargs": {"column": rule.column, **rule.parameters},
            "result": result,
        }
        records.append(
            {
                "source_table": failure.source_table,
                "rule_no": failure.rule_no,
                "failed_expectation": rule.kind,
                "failed_column": rule.column,
                "raw_record": "[]",
                "failure_details": json.dumps(details, default=str),
                "run_id": failure.run_id,
            }
        )

    def sample_failures(name: str) -> DataFrame:
        return sample_failing_values(read_table(name), rules_by_table[name]).withColumn(
            "source_table", lit(name)
        )

    samples_df = union_all(
        map_concurrently(spark, rules_by_table, sample_failures).values()
    )
    joined_df = create_literal_df(spark, records, QUARANTINE_SCHEMA).join(
        samples_df, ["source_table", "rule_no"], "left"
    )
    return joined_df.withColumn("raw_record", coalesce("sample", "raw_record")).drop(
        "sample"
    )


def _summarise_by_table(report_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    summary_df = (
        union_all(
            [
                report_df.select("source_table", "success"),
                quarantine_df.selectExpr("source_table", "1 AS stored"),
            ]
        )
        .groupBy("source_table")
        .agg(
            count("success").alias("rule_count"),
            count_if(~col("success")).alias("failed_rules"),
            count("stored").alias("quarantined_rows"),
            bool_and("success").alias("suite_success"),
        )
    )
    return summary_df.withColumn(
        "checkpoint_success", report_df.select(bool_and("success")).scalar()
    )
