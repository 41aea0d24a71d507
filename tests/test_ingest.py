"""Test the ingestion job's feed ordering, retries, restarts and input formats."""

from datetime import datetime, timedelta

import pytest

from tests.builders import (
    parse_timestamp,
    customer,
    create_df,
    order_row,
    product,
    values,
    write_feeds,
)
from tillhouse.functions.load_times import scheduled_load_utc
from tillhouse.plans.ingest import land_feed, build_landing_report, run_ingestion
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    RETURNS,
    read_feed,
    read_json_lines,
)


class FlakyReader:
    """Feed reader that records each attempt and fails the first `failures` reads of the orders feed."""

    def __init__(self, failures=0):
        self.failures = failures
        self.attempts = []

    def __call__(self, spark, input_dir, feed):
        self.attempts.append(feed)
        if feed == ORDERS and self.attempts.count(ORDERS) <= self.failures:
            raise OSError("The delivery is not there yet.")
        return read_feed(spark, input_dir, feed)


@pytest.fixture
def ingest(warehouse, tmp_path):
    # The truncated JSON document is synthetic test data.
    orders = [
        order_row("o1", "2025-01-01"),
        order_row("o1", "2025-01-01"),
        ("o2", '{"order', parse_timestamp("2025-01-01")),
    ]
    rows_by_feed = {
        ORDERS: orders,
        CUSTOMERS: [customer(None, "2025-01-01")],
        PRODUCTS: [product(1, "2025-01-01")],
    }
    input_dir = write_feeds(tmp_path / "delivery", rows_by_feed)

    def run(reader, run_id="monday"):
        return run_ingestion(
            warehouse, input_dir, run_id, read=reader, retry_delay=timedelta()
        )

    return run


EXPECTED_INGEST_COUNTS = [
    ("raw_customers", 1, 0, 0),
    ("raw_orders", 2, 1, 1),
    ("raw_products", 1, 0, 1),
]


def counts(report):
    return values(report.drop("ingest_date"))


def test_feeds_are_ingested_in_dependency_order_and_rejects_are_stored(
    ingest, warehouse
):
    reader = FlakyReader()
    assert counts(ingest(reader)) == EXPECTED_INGEST_COUNTS
    assert (set(reader.attempts[:2]), reader.attempts[2]) == (
        {PRODUCTS, CUSTOMERS},
        ORDERS,
    )
    assert values(warehouse.raw_table(ORDERS).side(rejected=True)) == [
        ("o2", '{"order', parse_timestamp("2025-01-01"))
    ]


def test_failed_feed_is_retried_twice(ingest):
    assert counts(ingest(FlakyReader(failures=2))) == EXPECTED_INGEST_COUNTS


def test_restart_ingests_only_unfinished_feeds(ingest, warehouse):
    with pytest.raises(OSError, match="not there yet"):
        ingest(FlakyReader(failures=3))
    assert not warehouse.raw_table(RETURNS).exists()

    reader = FlakyReader()
    assert counts(ingest(reader)) == EXPECTED_INGEST_COUNTS
    assert set(reader.attempts) == {ORDERS, RETURNS, INVENTORY}


def test_new_run_id_appends_rows(ingest, warehouse):
    ingest(FlakyReader())
    assert counts(ingest(FlakyReader(), "tuesday")) == EXPECTED_INGEST_COUNTS
    assert ("raw_orders", 4, 2, 1) in counts(build_landing_report(warehouse))


def test_json_lines_ingestion_extracts_id_and_adds_current_timestamp(
    spark, warehouse, tmp_path
):
    # Both the JSON document and the malformed line are synthetic test data.
    for feed in FEEDS:
        (tmp_path / f"{feed.table}.jsonl").write_text(
            f'{{"{feed.key.path}": "7"}}\nnot a document\n'
        )
    run_ingestion(warehouse, str(tmp_path), "lines", read=read_json_lines)

    now = "convert_timezone('America/New_York', localtimestamp())"
    is_recent = (
        f"{now} - ingested_at BETWEEN INTERVAL 0 MINUTES AND INTERVAL 10 MINUTES"
    )
    assert values(
        warehouse.raw_table(CUSTOMERS).read().selectExpr("customer_id", is_recent)
    ) == [(7, True)]
    assert values(
        warehouse.raw_table(ORDERS).side(rejected=True), "order_id", "raw_data"
    ) == [(None, "not a document")]


@pytest.mark.parametrize(
    ("zone", "instant", "day"),
    [
        ("America/New_York", "2025-07-01 02:00Z", "2025-06-30"),
        ("America/New_York", "2025-01-16 03:00Z", "2025-01-15"),
        ("Asia/Tokyo", "2025-01-15 13:00Z", "2025-01-15"),
    ],
)
def test_row_without_timestamp_delivered_an_hour_before_load_meets_cutoff(
    spark, warehouse, zone, instant, day
):
    delivered_at = datetime.fromisoformat(instant)
    no_timestamp_df = create_df(spark, [("o1", "{}", None)], ORDERS.schema)
    land_feed(
        warehouse, ORDERS, no_timestamp_df, day, zone=zone, delivered_at=delivered_at
    )
    assert values(warehouse.raw_table(ORDERS).read(), "ingested_at") == [
        (parse_timestamp(day),)
    ]
    assert scheduled_load_utc(
        parse_timestamp(day).date(), zone
    ) - delivered_at == timedelta(hours=1)
