"""Generate small raw tables in which nearly every row is an edge case.

Values are drawn from short lists, so ties, reverted values and shared contact details are common. Each feed is
skewed, with a third of its rows on one key. All data, including the corrupt payloads and lines, is synthetic.
"""

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import RawRow, write_feeds
from tillhouse.sources.delimited import FieldType, Layout
from tillhouse.sources.feeds import CUSTOMERS, INVENTORY, ORDERS, PRODUCTS, RETURNS
from tillhouse.stores.layouts import LAYOUTS
from tillhouse.vocabulary import ORDER_STATUSES, RETURN_REASONS, WAREHOUSE_LOCATIONS

INGESTION_DATES = (
    "2024-06-01",
    "2025-03-29",
    "2025-03-30",
    "2025-03-31",
    "2025-04-01",
    "2025-04-20",
    "2025-06-29",
)

_LOAD_TIME_OFFSETS = (
    timedelta(hours=-9),
    timedelta(minutes=-30),
    timedelta(0),
    timedelta(microseconds=1),
)
_INVALID_PAYLOADS = (
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    "17",
    '{"id": 1, "sta',
    '{"id": 1} junk',
    "<html>down</html>",
)
_CUSTOMER_IDS = (*range(1, 25), 2**40)
_PRODUCT_IDS = (*range(1, 15), 2**41)
_ORDER_IDS = (*(f"o{i}" for i in range(150)), "O1", "o1 ", "ö", "\U0001f600", "～", "")
_DAYS = (
    *(
        "2024-02-29",
        "2024-03-30",
        "2024-03-31",
        "2024-06-15",
        "2024-12-31",
        "2025-01-01",
        "2025-01-30",
    ),
    *("2025-05-30", "2025-05-31", "2025-06-30", "2019-12-31", "0001-01-01"),
    *("2025-02-30", "2025-1-5", "soon"),
)
_AMOUNTS = (
    100,
    100,
    150,
    400,
    399.99,
    "12.50",
    19.995,
    0,
    -100,
    0.004,
    100000.01,
    99999999.995,
    1e3,
    "many",
)
_STOCK_LEVELS = (0, 0, 19, 20, "7", 2.5, -3, 500, 10**30, "none")


def _generate_feed_rows(
    rng: Random, ids: Sequence, num_rows: int, make_payload: Callable[[], dict]
) -> list[RawRow]:
    rows: dict[tuple, RawRow] = {}
    for _ in range(num_rows):
        key = ids[0] if rng.random() < 1 / 3 else rng.choice(ids)
        load_time = datetime.fromisoformat(
            f"{rng.choice(INGESTION_DATES)} 23:00"
        ) + rng.choice(_LOAD_TIME_OFFSETS)
        if (key, load_time) in rows:
            load_time -= timedelta(seconds=rng.randrange(1, 1000))
        payload = (
            rng.choice(_INVALID_PAYLOADS)
            if rng.random() < 0.06
            else json.dumps(_corrupt_document(rng, make_payload()))
        )
        rows[key, load_time] = (key, payload, load_time)
    return [*rows.values(), *rng.sample(list(rows.values()), num_rows // 10)]


def _corrupt_document(rng: Random, document: dict) -> dict:
    key = rng.choice(list(document))
    corruption_type = rng.randrange(10)
    if corruption_type == 0:
        del document[key]
    elif corruption_type == 1:
        document[key] = None
    elif corruption_type == 2:
        document[key.upper()] = document.pop(key)
    return document


def _generate_feeds(rng: Random) -> dict:
    choice = rng.choice

    def make_customer() -> dict:
        address = {
            "address": choice(["1 Way", "1 Wa", ""]),
            "city": choice(["y", ""]),
            "country": choice(["A", "a", "B"]),
        }
        return {
            "firstName": choice(["Ada", "Bo", 7]),
            "lastName": "Test",
            "email": choice(
                [f"u{rng.randrange(150)}@x.example"] * 8
                + [" U1@X.example", "no at", ""]
            ),
            "phone": choice(["000-000", "", None] * 4 + [f"+1 {rng.randrange(30)}"]),
            "address": choice([address] * 8 + ["somewhere", '{"city": "quoted"}']),
        }

    def make_product() -> dict:
        return {
            "title": choice(["Lamp", "Lamp1"]),
            "brand": choice(["Testlight", None]),
            "category": choice(["lamps", "lamps", "Lamps", "", "rugs"]),
            "price": choice(_AMOUNTS),
            "stock": choice(_STOCK_LEVELS),
            "rating": choice([0, 4.555, 5.01, 12, "3"]),
            "description": "long " * choice([0, 4000]),
        }

    def make_order() -> dict:
        return {
            "customer_id": choice([*_CUSTOMER_IDS, *[1] * 12, "2", 3.4, 999]),
            "product_id": choice([*_PRODUCT_IDS, *[1] * 8, 999]),
            "status": choice([*ORDER_STATUSES * 3, "shipped", "", 5]),
            "shipping_address": 'line\nbreak, "quote", é',
            "order_date": choice(_DAYS),
            "total_amount": choice(_AMOUNTS),
        }

    def make_return() -> dict:
        return {
            "order_id": choice([*_ORDER_IDS[:30], *["o1"] * 15, "unknown"]),
            "customer_id": choice([*_CUSTOMER_IDS[:3], 999]),
            "reason": choice([*RETURN_REASONS, " DAMAGED"]),
            "return_date": choice(_DAYS),
            "refund_amount": choice(_AMOUNTS),
        }

    def make_inventory_snapshot() -> dict:
        return {
            "product_id": choice([*_PRODUCT_IDS, *[1] * 8, 999]),
            "stock_level": choice(_STOCK_LEVELS),
            "snapshot_date": choice([*_DAYS, "2030-12-14"]),
            "warehouse_location": choice([*WAREHOUSE_LOCATIONS, "apac"]),
        }

    late_arriving_product = (999, json.dumps(make_product()), datetime(2025, 4, 20, 22))
    return {
        CUSTOMERS: _generate_feed_rows(rng, (*_CUSTOMER_IDS, None), 150, make_customer),
        PRODUCTS: [
            *_generate_feed_rows(rng, (*_PRODUCT_IDS, None), 60, make_product),
            late_arriving_product,
        ],
        ORDERS: _generate_feed_rows(rng, _ORDER_IDS, 500, make_order),
        RETURNS: _generate_feed_rows(
            rng, [f"r{i}" for i in range(60)], 150, make_return
        ),
        INVENTORY: _generate_feed_rows(
            rng, [f"s{i}" for i in range(80)], 200, make_inventory_snapshot
        ),
    }


def _generate_field_value(rng: Random, field_type: FieldType) -> str:
    common_values, edge_cases = {
        "bigint": (
            ["1", "1", "2", "3", "4", ""],
            ["+7", "-0", str(2**63 - 1), str(2**63), "1.0", " 1", "-", "x"],
        ),
        "date": (
            ["2024-01-31", "2024-02-29", "2024-02-01", ""],
            ["2023-02-29", "2024-2-1", "2024"],
        ),
        "string": (
            ["a", "B", "\U0001f600", '"', ""],
            ["é", "x" * 16, "x" * 201, "a|b"],
        ),
    }.get(
        field_type.sql_type,
        (
            ["1.50", "-2.25", ""],
            ["7", ".5", "-0.005", "99999.994", "99999.995", "1e2", "1,5"],
        ),
    )
    return rng.choice(edge_cases if rng.random() < 0.03 else common_values)


def _generate_lines(rng: Random, layout: Layout) -> list[str]:
    lines = ["|".join(layout.names), "", "|"]
    for _ in range(80):
        fields = [
            _generate_field_value(rng, field_type) for _, field_type in layout.fields
        ]
        lines.append(
            "|".join(
                rng.choice(
                    [fields] * 6 + [fields[:4], [*fields, ""], [*fields, "x", "y"]]
                )
            )
        )
    return [*lines, lines[-1]]


def _write_lines(data_dir: Path, layout: Layout, lines: Sequence[str]) -> None:
    columns = {
        "file_name": pa.array(["lines.dat"] * len(lines), pa.string()),
        "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
        "line_text": pa.array(lines, pa.string()),
    }
    pq.write_table(pa.table(columns), data_dir / f"{layout.table}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    write_feeds(data_dir, _generate_feeds(rng))
    for layout in LAYOUTS:
        _write_lines(data_dir, layout, _generate_lines(rng, layout))


def write_empty_tables(data_dir: Path) -> None:
    write_feeds(data_dir, {})
    for layout in LAYOUTS:
        _write_lines(data_dir, layout, [])
