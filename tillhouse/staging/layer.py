"""The staging layer over a set of raw tables, exposing the DataFrames that downstream layers read."""

import zlib
from collections.abc import Callable, Collection
from contextvars import copy_context
from datetime import date, timedelta
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.load_times import first_load_day
from tillhouse.operators.frames import repartition_small_scan
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    Feed,
    read_feed,
)
from tillhouse.sources.warehouse import Warehouse, publish_view
from tillhouse.staging.models import latest, versions

STAGING_VIEWS = {
    "stg_products": PRODUCTS,
    "stg_customers": CUSTOMERS,
    "stg_orders": ORDERS,
    "stg_returns": RETURNS,
}

ReadFeed = Callable[[Feed], DataFrame]


class LandingWatermark(NamedTuple):
    """The latest landing number and earliest load date of a set of raw rows. Both are None if it is empty."""

    landing: int | None
    first_load: date | None

    def complete_through(self, last_load: date) -> date:
        """Return the last load date that precedes all of these rows, capped at `last_load`."""
        return (
            min(last_load, self.first_load - timedelta(days=1))
            if self.first_load
            else last_load
        )


class _PerFeedCache:
    """A thread-safe cache of one DataFrame per feed. Concurrent calls for a feed block until the first completes.

    The intermediate tables backing a result live as long as the scratch scope in which the cache was
    created, regardless of which scope first requests them.
    """

    def __init__(self, read: ReadFeed) -> None:
        self.results: dict[Feed, DataFrame] = {}
        self._read = read
        self._context = copy_context()
        self._locks = {feed: Lock() for feed in FEEDS}

    def __call__(self, feed: Feed) -> DataFrame:
        with self._locks[feed]:
            if feed not in self.results:
                self.results[feed] = self._context.copy().run(self._read, feed)
            return self.results[feed]


def _with_load_day(df: DataFrame) -> DataFrame:
    """Add the `load_day` column. Spark can skip files on a date, but not on a timestamp without a time zone."""
    return df.withColumn("load_day", first_load_day(col("ingested_at")))


def _parse_working_copy(raw: DataFrame, feed: Feed) -> DataFrame:
    return _with_load_day(versions(raw, feed.without_long_text()))


class Staging:
    """Provides the staged DataFrames for the five feeds.

    `raw` returns a feed's raw rows. These are parsed on every read, unless `read_parsed` supplies
    a materialized copy of their typed versions.
    """

    def __init__(
        self, spark: SparkSession, raw: ReadFeed, read_parsed: ReadFeed | None = None
    ) -> None:
        self.spark = spark
        self.raw = _PerFeedCache(raw)
        self._parsed = read_parsed and _PerFeedCache(read_parsed)
        self._working_copy = _PerFeedCache(
            lambda feed: materialize(self.latest(feed), dense=True)
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Staging":
        """Open `location` read-only, using `over_warehouse` if it is a warehouse and `over_folder` otherwise."""
        warehouse = Warehouse(spark, location)
        return (
            cls.over_warehouse(warehouse, store=False)
            if warehouse.exists()
            else cls.over_folder(spark, location)
        )

    @classmethod
    def over_folder(cls, spark: SparkSession, folder: str) -> "Staging":
        """Stage the raw tables stored in a folder as `<table>.parquet`."""
        return cls(
            spark, lambda feed: repartition_small_scan(read_feed(spark, folder, feed))
        )

    @classmethod
    def over_warehouse(cls, warehouse: Warehouse, *, store: bool = True) -> "Staging":
        """Stage the raw tables ingested into a warehouse.

        Parsing is the most expensive step, so its output is persisted to a table and updated incrementally
        with newly landed batches. Changing the feed's fields starts a new table.
        Only jobs should enable `store`; when it is off, new batches are parsed on every read.
        """

        def read_parsed(feed: Feed) -> DataFrame:
            def parse_batch(batch_df: DataFrame, landing: int) -> DataFrame:
                return _parse_working_copy(
                    repartition_small_scan(batch_df), feed
                ).withColumn("landing", lit(landing))

            table = warehouse.table(
                "staging", f"{feed.table}_parsed_{zlib.crc32(repr(feed).encode()):08x}"
            )
            return table.follow(warehouse.raw_table(feed), parse_batch, store=store)

        return cls(
            warehouse.spark, lambda feed: warehouse.raw_table(feed).read(), read_parsed
        )

    @property
    def is_parsed(self) -> bool:
        """Whether `versions` reads a materialized copy, which makes repeated column scans cheap."""
        return self._parsed is not None

    def parsed_once(self) -> "Staging":
        """Return a `Staging` that materializes the parsed rows on first use, for jobs that read them repeatedly."""
        if self._parsed:
            return self
        return Staging(
            self.spark,
            self.raw,
            lambda feed: materialize(
                _parse_working_copy(self.raw(feed), feed), dense=True
            ),
        )

    def between_loads(
        self, after: date | None = None, through: date | None = None
    ) -> "Staging":
        """Return a `Staging` filtered to rows where `after < load_day <= through`.

        Raw documents are filtered before parsing, and parsed files outside the range are skipped.
        Without bounds, this returns `self` so that multiple runs share its working copies.
        """
        if not (after or through):
            return self

        def filter_by_load_day(df: DataFrame) -> DataFrame:
            df = df.filter(col("load_day") > after) if after else df
            return df.filter(col("load_day") <= through) if through else df

        return Staging(
            self.spark,
            lambda feed: filter_by_load_day(_with_load_day(self.raw(feed))).drop(
                "load_day"
            ),
            self._parsed and (lambda feed: filter_by_load_day(self._parsed(feed))),
        )

    def landed_after(self, feed: Feed, landing: int | None) -> LandingWatermark | None:
        """Return the watermark of the rows ingested after the given landing number.

        Returns None outside a warehouse, where landing numbers are not tracked.
        """
        if not self._parsed or "landing" not in self._parsed(feed).columns:
            return None
        new_rows_df = self._parsed(feed).filter(col("landing") > (landing or 0))
        return LandingWatermark(
            *new_rows_df.agg(F.max("landing"), F.min("load_day")).first()
        )

    def versions(self, feed: Feed, fields: Collection[str] | None = None) -> DataFrame:
        """Return all versions of each entity with the given fields (by default, all except long text)."""
        projection = feed.without_long_text() if fields is None else feed.only(fields)
        if self._parsed:
            return self._parsed(feed).select(
                feed.key.name,
                *(field.name for field in projection.fields),
                "ingested_at",
            )
        return versions(self.raw(feed), projection)

    def latest(self, feed: Feed) -> DataFrame:
        """Return each entity's latest version without long text fields, using the working copy if available."""
        cached_df = self._working_copy.results.get(feed)
        return latest(self.versions(feed), feed) if cached_df is None else cached_df

    def ids(self, feed: Feed) -> DataFrame:
        """Return the distinct staged ids, which requires no sort."""
        return self.versions(feed, fields=()).select(feed.key.name).distinct()

    def working_copy(self, feed: Feed) -> DataFrame:
        """Return `latest`, materialized once for steps that read it repeatedly."""
        return self._working_copy(feed)

    def view(self, name: str) -> DataFrame:
        """Return one of the four staging views: each entity's latest version with all its fields."""
        feed = STAGING_VIEWS[name]
        return latest(versions(self.raw(feed), feed), feed)

    def publish(self, name: str) -> DataFrame:
        """Register a staging view as a temp view and return it."""
        return publish_view("staging", name, self.view(name))
