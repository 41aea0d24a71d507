"""The web shop's five document feeds, and the typed fields that staging extracts from each."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.documents import build_string_schema, cast_json_value
from tillhouse.operators.screening import screen


@dataclass(frozen=True)
class Field:
    """A staged column.

    `renames` is its dotted source path in the document, if that differs from its name. `is_long` marks free text
    that can span many kilobytes, which the staging views expose but no downstream layer or check reads.
    """

    name: str
    sql_type: str = "string"
    renames: str | None = None
    is_long: bool = False

    @property
    def path(self) -> str:
        return self.renames or self.name


@dataclass(frozen=True)
class Feed:
    """An append-only table of (id, JSON document, ingestion time); `key` defines the id column."""

    table: str
    key: Field
    fields: tuple[Field, ...]

    @property
    def schema(self) -> str:
        """The DDL schema of the raw table."""
        return f"{self.key.name} {self.key.sql_type}, raw_data string, ingested_at timestamp_ntz"

    @property
    def staged_schema(self) -> str:
        """The DDL schema of the staging view."""
        typed_columns = (
            f"{field.name} {field.sql_type}" for field in (self.key, *self.fields)
        )
        return f"{', '.join(typed_columns)}, ingested_at timestamp_ntz"

    @property
    def columns(self) -> list[str]:
        return [self.key.name, "raw_data", "ingested_at"]

    def only(self, field_names: Collection[str]) -> "Feed":
        """Return a copy of the feed that parses only the given fields."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name in field_names),
        )

    def without_long_text(self) -> "Feed":
        return self.only([field.name for field in self.fields if not field.is_long])


PRODUCTS = Feed(
    "raw_products",
    Field("product_id", "bigint", renames="id"),
    (
        Field("product_name", renames="title"),
        Field("brand"),
        Field("category"),
        Field("price", "decimal(10,2)"),
        Field("stock_quantity", "bigint", renames="stock"),
        Field("description", is_long=True),
        Field("rating", "decimal(3,2)"),
    ),
)

CUSTOMERS = Feed(
    "raw_customers",
    Field("customer_id", "bigint", renames="id"),
    (
        Field("first_name", renames="firstName"),
        Field("last_name", renames="lastName"),
        Field("email"),
        Field("phone"),
        Field("shipping_address", renames="address.address"),
        Field("city", renames="address.city"),
        Field("state", renames="address.state"),
        Field("country", renames="address.country"),
    ),
)

ORDERS = Feed(
    "raw_orders",
    Field("order_id"),
    (
        Field("customer_id", "bigint"),
        Field("product_id", "bigint"),
        Field("status"),
        Field("shipping_address", is_long=True),
        Field("order_date", "date"),
        Field("total_amount", "decimal(10,2)"),
    ),
)

RETURNS = Feed(
    "raw_returns",
    Field("return_id"),
    (
        Field("order_id"),
        Field("customer_id", "bigint"),
        Field("return_reason", renames="reason"),
        Field("return_date", "date"),
        Field("refund_amount", "decimal(10,2)"),
    ),
)

INVENTORY = Feed(
    "raw_inventory",
    Field("snapshot_id"),
    (
        Field("product_id", "bigint"),
        Field("stock_level", "bigint"),
        Field("snapshot_date", "date"),
        Field("warehouse_location"),
    ),
)

FEEDS = (PRODUCTS, CUSTOMERS, ORDERS, RETURNS, INVENTORY)


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read `<folder>/<table>.parquet`, a file or a folder of files, with the declared schema."""
    return spark.read.schema(feed.schema).parquet(f"{folder}/{feed.table}.parquet")


def read_json_lines(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read `<folder>/<table>.jsonl`, one JSON document per line, into the feed's raw schema.

    The id is extracted from the document. `ingested_at` is left null for the landing step to populate.
    """
    lines = spark.read.text(f"{folder}/{feed.table}.jsonl").toDF("raw_data")
    return screen(lines, build_string_schema([feed.key.path])).select(
        cast_json_value(col(f"document.{feed.key.path}"), feed.key.sql_type).alias(
            feed.key.name
        ),
        "raw_data",
        lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )


def stream_feed(
    spark: SparkSession,
    input_dir: str,
    feed: Feed,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `<input_dir>/<table>` and its subfolders, oldest first."""
    reader = spark.readStream.schema(feed.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{input_dir}/{feed.table}")
