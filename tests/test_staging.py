"""Test JSON payload validation and parsing in the staging layer."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    parse_timestamp,
    customer,
    create_df,
    order_row,
    build_staging,
    values,
    write_feeds,
)
from tillhouse.operators.scratch import scratch_scope
from tillhouse.operators.screening import EMPTY_KEY_SCHEMA, screen
from tillhouse.plans.ingest import run_ingestion
from tillhouse.sources.feeds import CUSTOMERS, ORDERS
from tillhouse.staging.layer import Staging
from tillhouse.staging.models import versions
from tillhouse.staging.profiling import profile_document_keys

VALID_PAYLOADS = [
    "{}",
    ' {"a": 1}\n',
    '{"a": 1, "a": 2}',
    '{"n": "text"}',
    '{"n": [{"c": 1}]}',
    '{"a": "}, null]"}',
]

# Synthetic payloads, deliberately malformed.
INVALID_PAYLOADS = [
    *("", " ", "null", "[]", '[{"a": 1}]', '"{}"', "12", "<html>Bad gateway</html>"),
    *(
        '{"a": "cut',
        '{"n": {"c": "cut',
        '{"n": "text", "a": 1',
        '{"a": 1,}',
        '{"n": {"c": tru}, "a": 1}',
    ),
    *(
        '{"a": 1} junk',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}, null',
        '{"a": 1}]',
    ),
    *(
        '{"a": 1},null] junk',
        '{"a": 1},{"_end": "guess"}] junk',
        '{"a": 0123456789.0123456789}',
    ),
    *("{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": "raw\ttab"}'),
]


@pytest.mark.parametrize(
    "schema",
    [
        EMPTY_KEY_SCHEMA,
        "struct<a: string, n: struct<c: string>>",
        "map<string, string>",
    ],
)
def test_screen_accepts_only_well_formed_json_objects(spark, schema):
    raw_df = create_df(
        spark,
        [(payload,) for payload in VALID_PAYLOADS + INVALID_PAYLOADS],
        "raw_data string",
    )
    valid_df = screen(raw_df, schema).filter("document IS NOT NULL")
    assert values(valid_df, "raw_data") == [
        (payload,) for payload in sorted(VALID_PAYLOADS)
    ]


def test_latest_valid_document_replaces_all_fields_and_malformed_ones_are_skipped(
    spark,
):
    # The malformed documents are synthetic.
    rows = [
        order_row("o1", "2025-01-01", total_amount=1),
        (
            "o1",
            '{"STATUS": "SHIPPED", "total_amount": "19.995", "customer_id": 2.5}',
            parse_timestamp("2025-01-02"),
        ),
        ("o1", '{"status": "DELIV', parse_timestamp("2025-01-03")),
        ("o2", "null", parse_timestamp("2025-01-03")),
    ]
    staged_df = build_staging(spark, {ORDERS: rows + rows}).view("stg_orders")
    assert values(staged_df) == [
        (
            "o1",
            3,
            None,
            None,
            None,
            None,
            Decimal("20.00"),
            parse_timestamp("2025-01-02"),
        )
    ]


def test_unquoted_numbers_keep_precision_and_numbers_in_strings_are_unchanged(spark):
    payload = r"""{"shipping_address": "\": 1.00000000000000000001, \\", "customer_id": 9007199254740993.0,
        "status":12345678901234567.89 , "product_id": 2.82879384806159e17, "total_amount": 1.00499999999999999999}"""
    staged_df = build_staging(
        spark, {ORDERS: [("o1", payload, parse_timestamp("2025-01-01"))]}
    ).view("stg_orders")
    assert values(
        staged_df,
        "customer_id",
        "product_id",
        "total_amount",
        "status",
        "shipping_address",
    ) == [
        (
            9007199254740993,
            282879384806159000,
            Decimal("1.00"),
            "12345678901234567.89",
            '": 1.00000000000000000001, \\',
        )
    ]


def test_string_column_nulls_arrays_and_objects_but_keeps_json_like_strings(spark):
    raw_statuses = [["A"], {"a": 1}, [], '["A"]', "{", True]
    rows = [
        order_row(f"o{i}", "2025-01-01", status=status)
        for i, status in enumerate(raw_statuses)
    ]
    staged_rows = values(
        build_staging(spark, {ORDERS: rows}).view("stg_orders"), "order_id", "status"
    )
    assert [status for _, status in staged_rows] == [
        None,
        None,
        None,
        '["A"]',
        "{",
        "true",
    ]


def test_strict_mode_raises_on_cast_failure_but_allows_missing_values(spark):
    def stage_order(**overrides):
        return versions(
            create_df(
                spark, [order_row("o1", "2025-01-01", **overrides)], ORDERS.schema
            ),
            ORDERS,
            strict=True,
        )

    assert values(stage_order(total_amount=None), "total_amount") == [(None,)]
    with pytest.raises(PySparkException, match="order_date does not fit date: soon"):
        stage_order(order_date="soon").collect()


def test_non_object_address_yields_nulls_without_affecting_other_fields(spark):
    rows = [
        customer(1, "2025-01-01", address='{"city": "quoted"}', phone=5551),
        customer(2, "2025-01-01", phone=""),
    ]
    staged_df = build_staging(spark, {CUSTOMERS: rows}).view("stg_customers")
    assert values(staged_df, "customer_id", "city", "phone") == [
        (1, None, "5551"),
        (2, "Testby", ""),
    ]


def test_null_ids_are_deduplicated_as_one_key(spark):
    rows = [
        customer(None, "2025-01-01", firstName="Old"),
        customer(None, "2025-01-02", firstName="New"),
    ]
    assert values(
        build_staging(spark, {CUSTOMERS: rows}).latest(CUSTOMERS), "first_name"
    ) == [("New",)]


def test_published_view_is_queryable(spark):
    build_staging(spark, {ORDERS: [order_row("o1", "2025-01-01")]}).publish(
        "stg_orders"
    )
    assert values(spark.sql("SELECT order_id FROM staging_stg_orders")) == [("o1",)]


def test_between_loads_filters_by_load_cutoff_time(spark):
    ingest_times = {
        "a": "2025-01-01 23:00",
        "b": "2025-01-01 23:00:01",
        "c": "2025-01-02 23:00",
        "d": "2025-01-03 00:00",
    }
    staging = build_staging(
        spark,
        {
            ORDERS: [
                order_row(key, ingested_at) for key, ingested_at in ingest_times.items()
            ]
        },
    )
    second_load = staging.between_loads(
        after=date(2025, 1, 1), through=date(2025, 1, 2)
    )
    assert (
        values(second_load.ids(ORDERS))
        == values(second_load.raw(ORDERS), "order_id")
        == [("b",), ("c",)]
    )


def test_warehouse_staging_parses_each_delivery_once(spark, warehouse, tmp_path):
    for i in range(3):
        delivery_dir = write_feeds(
            tmp_path / str(i), {ORDERS: [order_row(f"o{i}", "2025-01-01")]}
        )
        run_ingestion(warehouse, delivery_dir, f"delivery {i}")
        if i != 1:
            staged_df = Staging.over_warehouse(warehouse).versions(ORDERS)
    restaged_df = Staging.over_warehouse(warehouse).versions(ORDERS)
    assert values(staged_df, "order_id") == [("o0",), ("o1",), ("o2",)]
    assert sorted(restaged_df.inputFiles()) == sorted(staged_df.inputFiles())


def test_read_only_staging_includes_latest_delivery_without_writing(
    spark, warehouse, tmp_path
):
    for i in range(2):
        delivery_dir = write_feeds(
            tmp_path / str(i), {ORDERS: [order_row(f"o{i}", "2025-01-01")]}
        )
        run_ingestion(warehouse, delivery_dir, f"delivery {i}")
        files_before = set(Path(warehouse.root).rglob("*"))
        assert Staging.open(spark, warehouse.root).latest(ORDERS).count() == i + 1
        assert set(Path(warehouse.root).rglob("*")) == files_before
        Staging.over_warehouse(warehouse).versions(ORDERS)


def test_working_copy_outlives_requesting_scratch_scope(spark):
    staging = build_staging(
        spark, {ORDERS: [order_row("o1", "2025-01-01")]}
    ).parsed_once()
    with scratch_scope(spark):
        staging.working_copy(ORDERS)
    assert staging.working_copy(ORDERS).count() == staging.versions(ORDERS).count() == 1


def test_key_profile_counts_duplicate_keys_once_per_document(spark):
    rows = [
        (
            "o1",
            '{"k": 1, "k": 2, "K": null, "n": {"inner": 1}}',
            parse_timestamp("2025-01-01"),
        )
    ]
    profile_df = profile_document_keys(build_staging(spark, {ORDERS: rows}))
    assert values(
        profile_df, "doc_key", "document_count", "null_values", "has_case_twin"
    ) == [
        ("K", 1, 1, True),
        ("k", 1, 0, True),
        ("n", 1, 0, False),
    ]
