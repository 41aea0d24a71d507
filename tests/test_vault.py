"""Test history tables across multiple loads: changes, reverts, late-arriving data, reruns and interruptions.

All customers and phone numbers are synthetic test data.
"""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.awkward_tables import INGESTION_DATES
from tests.builders import (
    parse_timestamp,
    customer,
    create_df,
    order_row,
    product,
    build_staging,
    values,
)
from tests.comparison import assert_matches_sql
from tests.stops import Stopped, stop_before_writing
from tillhouse.definitions import get_standalone_sql
from tillhouse.plans.ingest import land_feed
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.staging.layer import Staging
from tillhouse.vault.current import merge_current_details
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import (
    CUSTOMER_SNAPSHOT,
    HISTORY_MODELS,
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER,
)


def january_date(day):
    return date(2025, 1, day)


def january_load_time(day):
    return parse_timestamp(f"{january_date(day)} 23:00")


def test_daily_incremental_loads_match_sql_definitions(spark, warehouse, awkward_dir):
    staging = Staging.over_folder(spark, awkward_dir).parsed_once()
    vault = Vault(warehouse, on_time=True)
    days = [date.fromisoformat(day) for day in INGESTION_DATES]
    for day in (*days, days[-1] + timedelta(days=1)):
        vault.load(staging, f"load {day}", through=day)
    vault.load(staging, "once more")

    assert values(
        vault.report("once more").select("rows_added", "rows_closed").distinct()
    ) == [(0, 0)]
    for model in HISTORY_MODELS:
        assert_matches_sql(
            vault.read(model), get_standalone_sql(model.name), awkward_dir
        )


def test_revert_creates_version_but_untracked_and_intraday_changes_do_not(
    spark, warehouse
):
    documents = [
        customer(1, "2025-01-01", phone="A"),
        customer(1, "2025-01-02", phone="B"),
        customer(1, "2025-01-03", phone="A"),
        customer(1, "2025-01-04", phone="A", firstName="Renamed"),
        customer(1, "2025-01-05 09:00", phone="C"),
        customer(1, "2025-01-05 10:00", phone="A"),
    ]
    vault = Vault(warehouse)
    vault.load(
        build_staging(spark, {CUSTOMERS: documents}),
        "all",
        models=[SAT_CUSTOMER, CUSTOMER_SNAPSHOT],
    )

    expected_history = [
        (january_load_time(1), january_load_time(2), "A"),
        (january_load_time(2), january_load_time(3), "B"),
        (january_load_time(3), None, "A"),
    ]
    assert (
        values(vault.read(SAT_CUSTOMER), "load_date", "end_date", "phone")
        == expected_history
    )
    assert (
        values(vault.read(CUSTOMER_SNAPSHOT), "valid_from", "valid_to", "phone")
        == expected_history
    )


def test_link_is_deferred_until_product_arrives_despite_interrupted_load(
    spark, warehouse
):
    orders = [
        order_row("prompt", "2025-01-10"),
        order_row("waits", "2025-01-01", product_id=2),
        order_row("corrected", "2025-01-01", product_id=2),
        order_row("corrected", "2025-01-15", product_id=1),
    ]
    staging = build_staging(
        spark,
        {
            ORDERS: orders,
            PRODUCTS: [product(1, "2025-01-01"), product(2, "2025-01-20")],
        },
    )
    vault = Vault(warehouse, on_time=True)
    models = [HUB_PRODUCT, HUB_ORDER, LINK_ORDER_PRODUCT]
    vault.load(staging, "first", through=january_date(10), models=models)
    with stop_before_writing("lnk_order_product"), pytest.raises(Stopped):
        vault.load(staging, "second", models=models)
    vault.load(staging, "second", models=models)

    links = vault.read(LINK_ORDER_PRODUCT).join(
        vault.read(HUB_ORDER).drop("load_date"), "order_hk"
    )
    assert values(links, "order_bk", "load_date") == [
        ("corrected", january_load_time(15)),
        ("prompt", january_load_time(10)),
        ("waits", january_load_time(20)),
    ]


@pytest.fixture(params=["warehouse", "elsewhere"])
def deliver(request, spark, warehouse):
    """Return a function that appends rows to warehouse or external raw tables and stages all rows so far."""
    delivered = defaultdict(list)

    def append_and_stage(rows_by_feed):
        for feed, new_rows in rows_by_feed.items():
            delivered[feed] += new_rows
            land_feed(
                warehouse,
                feed,
                create_df(spark, new_rows, feed.schema),
                f"up to row {len(delivered[feed])}",
            )
        return (
            Staging.over_warehouse(warehouse)
            if request.param == "warehouse"
            else build_staging(spark, delivered)
        )

    return append_and_stage


def test_link_stays_pending_across_loads_for_late_arriving_product(warehouse, deliver):
    orders = [
        order_row("waits", "2025-01-01", product_id=2),
        *(order_row(f"o{day}", f"2025-01-{day}") for day in (10, 20, 30)),
    ]
    staging = deliver({ORDERS: orders, PRODUCTS: [product(1, "2025-01-01")]})
    vault = Vault(warehouse)
    models = [HUB_PRODUCT, LINK_ORDER_PRODUCT]
    for day in (10, 20, 30):
        vault.load(staging, f"day {day}", through=january_date(day), models=models)
    vault.load(
        deliver({PRODUCTS: [product(2, "2025-01-05")]}),
        "after the late landing",
        models=models,
    )

    assert values(vault.read(LINK_ORDER_PRODUCT), "load_date") == [
        (january_load_time(day),) for day in (10, 20, 30, 31)
    ]


def test_next_load_includes_late_arriving_rows_regardless_of_age(warehouse, deliver):
    vault = Vault(warehouse)
    models = [HUB_CUSTOMER, SAT_CUSTOMER]
    vault.load(
        deliver({CUSTOMERS: [customer(1, "2025-01-20", phone="newer")]}),
        "first",
        models=models,
    )
    late_rows = [
        customer(1, "2025-01-19", phone="older"),
        customer(2, "2025-01-20"),
        customer(3, "2023-01-02"),
    ]
    vault.load(deliver({CUSTOMERS: late_rows}), "second", models=models)

    hub, satellite = map(vault.read, models)
    assert values(hub, "customer_bk", "load_date") == [
        (1, january_load_time(20)),
        (2, january_load_time(21)),
        (3, january_load_time(21)),
    ]
    assert values(satellite, "phone") == [("555-012",), ("555-013",), ("newer",)]


def test_load_lookback_is_bounded_by_oldest_new_row(spark, warehouse, monkeypatch):
    lower_bounds = []
    original_between_loads = Staging.between_loads

    def spy_between_loads(staging, after, through):
        lower_bounds.append(after)
        return original_between_loads(staging, after, through)

    monkeypatch.setattr(Staging, "between_loads", spy_between_loads)
    for day in (10, 20, 15, 25):
        land_feed(
            warehouse,
            CUSTOMERS,
            create_df(spark, [customer(day, f"2025-01-{day}")], CUSTOMERS.schema),
            str(day),
        )
        Vault(warehouse).load(
            Staging.over_warehouse(warehouse), str(day), models=[HUB_CUSTOMER]
        )
    assert lower_bounds == [None, january_date(10), january_date(14), january_date(21)]


def test_load_for_already_loaded_date_is_noop(spark, warehouse):
    staging = build_staging(spark, {CUSTOMERS: [customer(1, "2025-01-05")]})
    vault = Vault(warehouse)
    vault.load(staging, "first", models=[HUB_CUSTOMER])
    vault.load(staging, "earlier", through=january_date(4), models=[HUB_CUSTOMER])
    assert values(vault.report("earlier", [HUB_CUSTOMER])) == [
        ("hub_customer", 1, 0, 0, 1)
    ]


def test_rerun_loads_new_rows_without_delaying_next_daily_load(warehouse, deliver):
    vault = Vault(warehouse)
    models = [HUB_CUSTOMER, SAT_CUSTOMER]
    runs = [
        (20, [customer(1, "2025-01-20", phone="a")]),
        (
            20,
            [
                customer(1, "2025-01-20 22:30", phone="b"),
                customer(2, "2025-01-02", phone="x"),
            ],
        ),
        (21, [customer(1, "2025-01-21", phone="c")]),
        (
            20,
            [
                customer(1, "2025-01-20 22:45", phone="overtaken"),
                customer(3, "2025-01-20", phone="y"),
            ],
        ),
    ]
    for run_number, (day, rows) in enumerate(runs):
        vault.load(
            deliver({CUSTOMERS: rows}),
            f"run {run_number}",
            through=january_date(day),
            models=models,
        )

    one_second = timedelta(seconds=1)
    assert values(vault.read(HUB_CUSTOMER), "customer_bk") == [(1,), (2,), (3,)]
    assert values(vault.read(SAT_CUSTOMER), "phone", "load_date") == [
        ("a", january_load_time(20)),
        ("b", january_load_time(20) + one_second),
        ("c", january_load_time(21)),
        ("x", january_load_time(20) + one_second),
        ("y", january_load_time(21) + one_second),
    ]


def test_merge_is_atomic_and_idempotent(spark, warehouse):
    def merge(day, run_id, *documents):
        staged = build_staging(spark, {CUSTOMERS: documents}).latest(CUSTOMERS)
        merged = merge_current_details(
            warehouse, SAT_CUSTOMER, staged, january_date(day), run_id
        )
        return values(merged, "phone", "first_name", "load_date", "merge_action")

    first_batch = [
        customer(1, "2025-01-01", phone="1"),
        customer(2, "2025-01-01", phone="2"),
    ]
    second_batch = [
        customer(1, "2025-01-02", phone="1", firstName="Renamed"),
        customer(2, "2025-01-02", phone="2b", firstName="Renamed"),
        customer(3, "2025-01-02", phone="3"),
    ]
    initial_rows = merge(1, "first", *first_batch)
    with stop_before_writing("sat_customer_details_current"), pytest.raises(Stopped):
        merge(2, "second", *second_batch)
    assert merge(1, "first", *first_batch) == initial_rows

    expected_rows = [
        ("1", "Ada", january_load_time(1)),
        ("2b", "Renamed", january_load_time(2)),
        ("3", "Ada", january_load_time(2)),
    ]
    expected_actions = ("unchanged", "updated", "inserted")
    assert merge(2, "second", *second_batch) == [
        (*row, action) for row, action in zip(expected_rows, expected_actions)
    ]
    assert merge(3, "third", *second_batch) == [
        (*row, "unchanged") for row in expected_rows
    ]
