"""Test data builders for raw rows and tables. All people, products and addresses are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Feed,
)
from tillhouse.staging.layer import Staging

RawRow = tuple[int | str | None, str, datetime]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame like `createDataFrame`, but via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def parse_timestamp(text: str) -> datetime:
    """Parse a timestamp; a date without a time defaults to the nightly load at 22:00."""
    return datetime.fromisoformat(text if " " in text else f"{text} 22:00")


def customer(key: int | None, load_time: str, **overrides: object) -> RawRow:
    address = {
        "address": f"{key} Test Lane",
        "city": "Testby",
        "state": "Testmark",
        "country": "Testland",
    }
    contact = {
        "email": f"buyer{key}@shop.example",
        "phone": f"555-01{key}",
        "address": address,
    }
    return (
        key,
        json.dumps(
            {"id": key, "firstName": "Ada", "lastName": "Test", **contact, **overrides}
        ),
        parse_timestamp(load_time),
    )


def product(key: int | None, load_time: str, **overrides: object) -> RawRow:
    defaults = {
        "title": f"Lamp {key}",
        "brand": "Testlight",
        "category": "lamps",
        "description": "A lamp.",
    }
    return (
        key,
        json.dumps(
            {"id": key, **defaults, "price": 20, "stock": 5, "rating": 4, **overrides}
        ),
        parse_timestamp(load_time),
    )


def order_row(key: str, load_time: str, **overrides: object) -> RawRow:
    defaults = {
        "customer_id": 1,
        "product_id": 1,
        "status": "PENDING",
        "order_date": load_time[:10],
        "total_amount": 100,
    }
    return (
        key,
        json.dumps({"order_id": key, **defaults, **overrides}),
        parse_timestamp(load_time),
    )


def return_row(key: str, load_time: str, **overrides: object) -> RawRow:
    defaults = {
        "order_id": "o1",
        "customer_id": 1,
        "reason": "DAMAGED",
        "return_date": load_time[:10],
        "refund_amount": 10,
    }
    return (
        key,
        json.dumps({"return_id": key, **defaults, **overrides}),
        parse_timestamp(load_time),
    )


def inventory_row(key: str, load_time: str, **overrides: object) -> RawRow:
    defaults = {
        "product_id": 1,
        "stock_level": 50,
        "snapshot_date": load_time[:10],
        "warehouse_location": "APAC",
    }
    return (
        key,
        json.dumps({"snapshot_id": key, **defaults, **overrides}),
        parse_timestamp(load_time),
    )


def write_feed(path: Path, feed: Feed, rows: Iterable[RawRow]) -> None:
    key_type = pa.int64() if feed.key.sql_type == "bigint" else pa.string()
    schema = pa.schema(zip(feed.columns, (key_type, pa.string(), pa.timestamp("us"))))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(feed.columns, row)) for row in rows], schema),
        path,
    )


def write_feeds(data_dir: Path, rows_by_feed: Mapping[Feed, Iterable[RawRow]]) -> str:
    """Write all five feeds to `data_dir` and return its path. Omitted feeds are written as empty tables."""
    for feed in FEEDS:
        write_feed(data_dir / f"{feed.table}.parquet", feed, rows_by_feed.get(feed, ()))
    return str(data_dir)


def read_rows(data_dir: str, feed: Feed) -> list[RawRow]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{feed.table}.parquet").to_pylist()
    ]


def build_staging(
    spark: SparkSession, rows_by_feed: Mapping[Feed, Iterable[RawRow]]
) -> Staging:
    return Staging(
        spark, lambda feed: create_df(spark, rows_by_feed.get(feed, ()), feed.schema)
    )


def build_valid_rows(load_date: date) -> dict[Feed, list[RawRow]]:
    """Build one nightly batch that passes all staging rules and the blocking column tests of every layer."""
    load_time = load_date.isoformat()
    return {
        CUSTOMERS: [customer(i, load_time) for i in range(1, 101)],
        PRODUCTS: [product(1, load_time), product(2, load_time, brand=None)],
        ORDERS: [order_row(f"o{i}", load_time, customer_id=i) for i in range(1, 101)],
        RETURNS: [return_row("r1", load_time)],
        INVENTORY: [inventory_row("s1", load_time)],
    }
