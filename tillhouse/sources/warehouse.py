"""A warehouse is a folder with one subfolder per layer (raw, staging, vault, marts) and table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.scratch import create_scratch_folder
from tillhouse.sources.feeds import Feed
from tillhouse.sources.folders import glob
from tillhouse.sources.tables import KeyedTable, ValidatedTable, Table


class Warehouse:
    """A catalog of the tables under `root`, which can be on any file system that Spark can write to.

    Set `sole_writer` only if nothing else writes to the requested tables; each is then listed only once.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, sole_writer: bool = False
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.sole_writer = sole_writer
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder, deleted when the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def exists(self) -> bool:
        """Return whether any data has been ingested or loaded under `root`."""
        return bool(glob(self.spark, f"{self.root}/raw"))

    def folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table:
        """Return a table that supports append and replace writes."""
        return self._shared(Table(self.spark, self.folder(layer, name)))

    def keyed_table(
        self, layer: str, name: str, keys: Sequence[str], **options: object
    ) -> KeyedTable:
        """Return a table that supports upserts. `options` are passed to `KeyedTable`."""
        return self._shared(
            KeyedTable(self.spark, self.folder(layer, name), keys, **options)
        )

    def screened_table(
        self, layer: str, name: str, schema: StructType | str
    ) -> ValidatedTable:
        """Return a table that quarantines rejected rows."""
        return self._shared(
            ValidatedTable(self.spark, self.folder(layer, name), schema)
        )

    def raw_table(self, feed: Feed) -> ValidatedTable:
        """Return the raw landing table for a feed."""
        return self.screened_table("raw", feed.table, feed.schema)

    def superseded_folders(self) -> list[str]:
        """List the write folders, across all tables, that new readers no longer need."""
        tables = (
            Table(self.spark, folder) for folder in glob(self.spark, f"{self.root}/*/*")
        )
        return [folder for table in tables for folder in table.superseded_folders()]

    def _shared[T: Table](self, table: T) -> T:
        """Cache one instance per table, so reads after a write can skip schema inference."""
        if self.sole_writer and table.folder not in self._tables:
            table.keep_track()
        return self._tables.setdefault(table.folder, table)


def publish_view(layer: str, name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temp view `<layer>_<name>` and return the view."""
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df.sparkSession.table(f"{layer}_{name}")
