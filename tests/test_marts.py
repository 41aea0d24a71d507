"""Test the date dimension, the incremental order fact, and the wide table on a hand-verifiable example."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.awkward_tables import INGESTION_DATES
from tests.builders import (
    customer,
    return_row,
    order_row,
    product,
    build_staging,
    inventory_row,
    values,
    write_feeds,
)
from tests.comparison import assert_matches_sql
from tillhouse.definitions import get_standalone_sql
from tillhouse.marts import direct
from tillhouse.marts.dimensions import dim_date
from tillhouse.marts.incremental import merge_order_fact, get_merged_order_fact_table
from tillhouse.plans.ingest import run_ingestion
from tillhouse.plans.merges import run_merges
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, PRODUCTS, RETURNS
from tillhouse.staging.layer import Staging


def test_dim_date_matches_sql(spark, tmp_path):
    assert_matches_sql(dim_date(spark), get_standalone_sql("dim_date"), str(tmp_path))


def test_dim_date_with_custom_range_and_weekend(spark):
    dates_df = dim_date(spark, date(2021, 1, 1), 3, weekend=["Fri", "Sat"])
    assert values(dates_df, "day", "day_of_week", "week_of_year", "is_weekend") == [
        (1, 5, 53, True),
        (2, 6, 53, True),
        (3, 0, 53, False),
    ]


def test_incremental_order_fact_matches_full_rebuild(spark, warehouse, awkward_dir):
    staging = Staging.over_folder(spark, awkward_dir).parsed_once()
    load_days = [
        date.fromisoformat(day) + timedelta(days=1) for day in INGESTION_DATES[::2]
    ]
    for since, day in zip([None, *load_days], load_days):
        merge_order_fact(
            warehouse, staging.between_loads(through=day), f"merge {day}", since=since
        )
    rerun_df = merge_order_fact(warehouse, staging, "all once more")

    assert values(rerun_df.select("merge_action").distinct()) == [("unchanged",)]
    assert_matches_sql(
        rerun_df.drop("merge_action"), get_standalone_sql("fact_orders"), awkward_dir
    )


def test_late_arriving_rows_are_merged(spark, warehouse, tmp_path):
    batches_by_day = {
        29: {
            ORDERS: [order_row("o1", "2025-06-29"), order_row("o2", "2025-06-29 23:30")]
        },
        30: {
            ORDERS: [
                order_row("late", "2025-06-01"),
                order_row("o1", "2025-06-02", status="OUTDATED"),
            ],
            RETURNS: [return_row("r1", "2025-06-03")],
            CUSTOMERS: [customer(1, "2025-06-04")],
        },
    }
    for day, rows_by_feed in batches_by_day.items():
        run_ingestion(
            warehouse, write_feeds(tmp_path / str(day), rows_by_feed), str(day)
        )
        today = date(2025, 6, day)
        yesterday = date(2025, 6, day - 1)
        run_merges(
            Staging.over_warehouse(warehouse),
            warehouse,
            today,
            str(day),
            since=yesterday,
        )

    merged = (
        get_merged_order_fact_table(warehouse)
        .read()
        .filter("customer_sk IS NOT NULL AND status = 'PENDING'")
    )
    assert values(merged, "order_id", "is_returned") == [
        ("late", 0),
        ("o1", 1),
        ("o2", 0),
    ]


@pytest.fixture(scope="module")
def wide(spark):
    """Return a function that lists a wide table column's values for orders o1 to o5."""
    rows_by_feed = {
        CUSTOMERS: [customer(1, "2024-01-01"), customer(2, "2024-01-01")],
        PRODUCTS: [product(1, "2024-01-01"), product(2, "2024-01-01")],
        ORDERS: [
            order_row("o1", "2025-01-01", total_amount=100),
            order_row("o2", "2025-01-31", total_amount=200),
            order_row("o3", "2025-03-03", total_amount=400),
            order_row("o4", "2025-03-03", total_amount=50, customer_id=2, product_id=2),
            order_row(
                "o5",
                "2025-03-03",
                total_amount=10,
                customer_id=9,
                product_id=9,
                order_date="soon",
            ),
        ],
        RETURNS: [
            return_row("r1", "2025-01-09"),
            return_row("r2", "2025-01-09", reason="WRONG_SIZE"),
        ],
        INVENTORY: [
            inventory_row("s1", "2025-02-01", stock_level=0),
            inventory_row("s2", "2025-03-01", snapshot_date="2025-01-01"),
        ],
    }
    wide_rows = sorted(direct.wide_orders(build_staging(spark, rows_by_feed)).collect())
    return lambda column: [row[column] for row in wide_rows]


def test_order_with_two_returns_has_one_row_with_latest_return(wide):
    assert wide("order_id") == ["o1", "o2", "o3", "o4", "o5"]
    assert wide("return_reason") == ["WRONG_SIZE", None, None, None, None]
    assert wide("product_return_rate_pct") == [Decimal("33.33")] * 3 + [0, 0]


def test_latest_stock_uses_snapshot_date_not_ingestion_time(wide):
    assert wide("latest_stock_level") == [0, 0, 0, None, None]


def test_customer_history(wide):
    assert wide("customer_running_revenue") == [100, 300, 700, 50, 10]
    assert wide("days_since_last_order") == [None, 30, 31, None, None]


def test_unknown_customers_have_no_lifetime_value_and_rank_first(wide):
    assert wide("customer_lifetime_value") == [700, 700, 700, 50, None]
    assert wide("customer_revenue_rank") == [2, 2, 2, 3, 1]


def test_orders_of_one_customer_can_span_quartiles(wide):
    assert wide("customer_monetary_quartile") == [1, 2, 3, 1, 4]
    assert wide("customer_segment")[1:3] == ["Recent Customers", "Loyal Customers"]


def test_rolling_revenue_uses_inclusive_thirty_day_lookback(wide):
    assert wide("product_30d_rolling_revenue") == [100, 300, 400, 50, 10]


def test_category_rank_and_share_are_computed_at_order_grain(wide):
    assert wide("product_rank_in_category") == [1, 1, 1, 4, 1]
    assert wide("product_category_revenue_share_pct") == [Decimal("32.56")] * 3 + [
        Decimal("2.33"),
        None,
    ]


def test_month_over_month_growth_skips_months_without_orders(wide):
    assert wide("category_mom_revenue_growth_pct") == [None, None, 50, 50, None]
