"""Live stock levels from the stream of inventory counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, struct, when

from tillhouse.functions.labels import stock_flags
from tillhouse.operators.frames import union_all
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import INVENTORY
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.state import filter_changed, get_version_changes

_STOCK_KEY = ("product_id", "warehouse_location")
_RECENCY_COLUMNS = ("snapshot_date", "snapshot_id")


class WarehouseStock(StreamJob):
    """Maintains the latest inventory count and stock flags per product and warehouse (the stock key).

    A correction emits a tombstone for the old count and inserts the new one. Each stock key's state is its latest
    entry. Earlier counts are looked up, in a table sorted by stock key, only if that entry is a tombstone.
    """

    name = "warehouse_stock"
    feeds = (INVENTORY,)
    keys = _STOCK_KEY

    def changes(self, raw_counts: DataFrame) -> DataFrame:
        """Emit upserts and tombstones for changed counts, plus each affected stock key's latest entry (`is_top`)."""

        def build_entry(version: str, *, deleted: bool) -> Column:
            key_columns = (f"{version}.{name}" for name in _STOCK_KEY)
            sort_columns = (
                f"{version}.snapshot_date",
                "snapshot_id",
                f"{version}.ingested_at",
            )
            return struct(
                *key_columns,
                *sort_columns,
                lit(deleted).alias("_deleted"),
                f"{version}.stock_level",
            )

        snapshot_key = when(
            ~col("is_top"), struct(*(f"entry.{name}" for name in _RECENCY_COLUMNS))
        )
        return (
            filter_changed(
                get_version_changes(
                    raw_counts, INVENTORY, *_STOCK_KEY, "snapshot_date", "stock_level"
                )
            )
            .select(
                explode(
                    array(
                        build_entry("before", deleted=True),
                        build_entry("after", deleted=False),
                    )
                ).alias("entry")
            )
            .filter(
                " AND ".join(
                    f"entry.{name} IS NOT NULL"
                    for name in (*_STOCK_KEY, "snapshot_date")
                )
            )
            .withColumn("is_top", explode(lit([True, False])))
            .groupBy(
                *(f"entry.{name}" for name in _STOCK_KEY),
                "is_top",
                snapshot_key.alias("place"),
            )
            .agg(F.max("entry").alias("entry"))
            .select("is_top", "entry.*")
            .drop("ingested_at")
        )

    def store(self, run_id: str, changes: DataFrame) -> None:
        counts_table = self.lookup_table("counts", [*_STOCK_KEY, *_RECENCY_COLUMNS])
        counts_table.upsert(changes.filter("NOT is_top").drop("is_top"), run_id)

        retracted_keys = materialize(
            changes.filter("is_top AND _deleted").select(*_STOCK_KEY)
        )
        fallback_counts = retracted_keys.join(
            get_latest_per_key(
                counts_table.rows_with(retracted_keys), _STOCK_KEY, _RECENCY_COLUMNS
            ),
            list(_STOCK_KEY),
            "left",
        )
        stock_levels = union_all(
            [changes.filter("is_top AND NOT _deleted"), fallback_counts]
        )
        self.table.upsert(
            stock_levels.withColumns(stock_flags(col("stock_level"))).select(
                *_STOCK_KEY,
                "snapshot_id",
                "snapshot_date",
                "stock_level",
                "is_out_of_stock",
                "is_low_stock",
                isnull("snapshot_id").alias("_deleted"),
            ),
            run_id,
        )
