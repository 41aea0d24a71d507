"""Base class for streaming jobs, with checkpointing in the warehouse and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.load_times import LOAD_ZONE
from tillhouse.operators.frames import union_all
from tillhouse.operators.scratch import materialize, scratch_scope
from tillhouse.sources.feeds import Feed, stream_feed
from tillhouse.sources.folders import exists
from tillhouse.sources.tables import KeyedTable, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.state import state_settings

LAYER = "live"


class StreamJob(ABC):
    """Keeps the live-layer table `name` up to date from streams of the raw `feeds`.

    A job computes its `changes` in the stream, where it can keep a small amount of state per key, and must
    `store` them without scanning its table. There is no watermark, so late rows are accepted and state never expires.

    Each batch writes under its own run id. When Spark replays a batch after a restart, tables that
    already committed it skip the write, so no row is lost or duplicated.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[Feed, ...]]
    keys: ClassVar[tuple[str, ...]]
    newest_by: ClassVar[str | None] = None
    keeps_state: ClassVar[bool] = True

    def __init__(self, warehouse: Warehouse, zone: str = LOAD_ZONE) -> None:
        self.warehouse = warehouse
        self.zone = zone

    @property
    def table(self) -> Table:
        return self.warehouse.keyed_table(
            LAYER, self.name, self.keys, newest_by=self.newest_by
        )

    def lookup_table(self, suffix: str, keys: Sequence[str]) -> KeyedTable:
        """Return an auxiliary table for this job, with small pages for efficient point lookups."""
        return self.warehouse.keyed_table(
            LAYER, f"{self.name}_{suffix}", keys, rows_per_page=50
        )

    @abstractmethod
    def changes(self, *raw_streams: DataFrame) -> DataFrame:
        """Build the stream of changes to store, given one raw stream per feed."""

    def store(self, run_id: str, changes: DataFrame) -> None:
        """Apply a batch of `changes`. `table` must be written last."""
        self.table.upsert(changes, run_id)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.table.read()

    def start(
        self, *raw_streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. `every` is the trigger interval ("1 minute"); if omitted, run until caught up."""
        checkpoint = self.warehouse.folder("checkpoints", self.name)
        if self.table.exists() and not exists(self.warehouse.spark, checkpoint):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches would be taken for ones already stored."
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = type(self)(
            Warehouse(self.warehouse.spark, self.warehouse.root, sole_writer=True),
            self.zone,
        )
        changes = self.changes(*raw_streams)
        with state_settings(changes.sparkSession):
            return (
                changes.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .foreachBatch(writer._on_batch)
                .start()
            )

    def follow(
        self,
        inbox: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query on the files delivered to `<inbox>/<feed>`."""
        spark = self.warehouse.spark
        streams = (
            stream_feed(spark, inbox, feed, files_per_batch=files_per_batch)
            for feed in self.feeds
        )
        return self.start(*streams, every=every)

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        run_id = f"{self.name} batch {batch_id}"
        with scratch_scope(self.warehouse.spark):
            # Evaluating a batch updates the state store, so it must be fully evaluated exactly once, even on replay.
            changes = materialize(changes) if self.keeps_state else changes
            if not self.table.has_run(run_id):
                self.store(run_id, changes)


def accumulate_totals(totals: KeyedTable, amounts: DataFrame) -> DataFrame:
    """Return the updated totals for the keys in `amounts`. All non-key columns are summed."""
    measure_fields = [
        field for field in amounts.schema if field.name not in totals.keys
    ]
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    ]
    deltas = amounts.groupBy(*totals.keys).agg(*sum_exprs)
    if not totals.exists():
        return deltas
    deltas = materialize(deltas)
    return (
        union_all([deltas, totals.rows_with(deltas.select(*totals.keys))])
        .groupBy(*totals.keys)
        .agg(*sum_exprs)
    )
