"""Parquet tables with atomic, idempotent writes.

Every write goes to a new subfolder of the table, named after its run, and is committed once Spark
has written the `_SUCCESS` marker there. As a result, partial writes are never visible, a restarted run
can detect its committed writes, and a table can be rebuilt from its own rows. Nothing is ever
overwritten or deleted. A table must have only one writer at a time.
"""

import hashlib
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.sources.folders import ZSTD_PARQUET_OPTIONS, exists, folder_size, glob

MAX_WRITES = 32

# Lookups of up to this many keys are pushed down to Parquet, which then reads one page per key per write.
_MAX_PUSHDOWN_KEYS = 256

Derive = Callable[[DataFrame, int], DataFrame]


class Write(NamedTuple):
    """Metadata for a table write. Once committed, it supersedes earlier writes numbered `hides_from` or higher."""

    number: int
    hides_from: int
    run_tag: str
    folder: str


def _parse_write_folder(folder: str) -> Write:
    number, kind, run_tag, _ = folder.rpartition("/")[2].split("-")
    supersedes_from = {"append": number, "replace": 0}.get(
        kind, kind.removeprefix("merge")
    )
    return Write(int(number), int(supersedes_from), run_tag, folder)


def _run_tag(run_id: str) -> str:
    """Return a readable, path-safe tag for a run id, with a hash suffix to avoid collisions."""
    sanitized_id = re.sub(r"[^A-Za-z0-9]", "_", run_id)[:48]
    return f"{sanitized_id}_{hashlib.sha256(run_id.encode()).hexdigest()[:12]}"


class Table:
    """A table that supports append and replace writes.

    Writes are idempotent per `run_id`: if the run has already committed to the table, the write is
    skipped. Writes without a `run_id` always execute.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._written_schema: StructType | None = None
        self._known_writes: list[Write] | None = None

    def keep_track(self) -> None:
        """Track writes in memory instead of listing the folder again.

        All further writes must go through this instance, as they do in a streaming job. Writes superseded
        by compaction are evicted, so their runs are no longer recognized.
        """
        self._known_writes = self._live()

    def exists(self) -> bool:
        return self._last_number() > 0

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has committed a write to the table."""
        return bool(self._of_run(run_id))

    def append(self, df: DataFrame, run_id: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(df, "append", run_id)

    def replace(self, df: DataFrame, run_id: str | None = None) -> None:
        """Atomically replace the table's contents. Readers see the old rows until the write commits."""
        self._write(df, "replace", run_id)

    def follow(
        self, source: "Table", transform: Derive, *, store: bool = True
    ) -> DataFrame:
        """Return this table's rows plus `transform` applied to the unprocessed rows of the append-only `source`.

        `transform` also receives the latest source write number. If `store` is true, its result is appended
        under that number, which serves as the watermark for the next call.
        """
        target_writes = self._live()
        watermark = target_writes[-1].number if target_writes else 0
        newer_writes = takewhile(
            lambda write: write.number > watermark, source._newest_first()
        )
        pending_writes = sorted(newer_writes) if target_writes else source._selected()
        if not pending_writes:
            return self._rows(target_writes)
        incremental_df = transform(
            source._rows(pending_writes), pending_writes[-1].number
        )
        if not store:
            return (
                union_all([self._rows(target_writes), incremental_df])
                if target_writes
                else incremental_df
            )
        self._write(incremental_df, "append", number=pending_writes[-1].number)
        return self.read()

    def compact(self, max_writes: int = MAX_WRITES) -> None:
        """Compact the newest writes into one if the table has more than `max_writes` live writes.

        Compaction is size-tiered: a write is merged only once the later writes together reach its size. A row is
        therefore rewritten about once per doubling of the table, and small changes never rewrite a large snapshot.

        Call this before a run's write, not after: a restart detects the run by that write, so it must stay live.
        """
        live_writes = self._live()
        if len(live_writes) <= max_writes:
            return
        sizes = [folder_size(self.spark, write.folder) for write in live_writes]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(live_writes) - 2,
        )
        self._write(
            self._merged(live_writes[start:], is_whole=start == 0),
            f"merge{live_writes[start].hides_from}",
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        return self._rows(self._selected())

    def read_if_exists(self) -> DataFrame | None:
        return self.read() if self.exists() else None

    def written_by(self, run_id: str) -> DataFrame:
        """Return the rows written by the given run."""
        return self._rows(self._selected(run_id))

    def read_before(self, run_id: str) -> DataFrame:
        """Return the snapshot just before the run's write, which is empty if the run created the table."""
        return self._before(run_id, self._rows)

    def current_folders(self) -> list[str]:
        """Return the Parquet folders that `read` scans. A table that is only ever replaced has exactly one."""
        return [write.folder for write in self._selected()]

    def superseded_folders(self) -> list[str]:
        """List superseded and aborted write folders for retention cleanup. New readers do not need them."""
        live_writes = set(self._live())
        last_number = max((write.number for write in live_writes), default=0)
        return [
            write.folder
            for write in self._begun()
            if write.number <= last_number and write not in live_writes
        ]

    def _begun(self) -> list[Write]:
        if self._known_writes is not None:
            return self._known_writes
        return [
            _parse_write_folder(folder)
            for folder in glob(self.spark, f"{self.folder}/*-*-*-*")
        ]

    def _is_finished(self, write: Write) -> bool:
        return self._known_writes is not None or exists(
            self.spark, f"{write.folder}/_SUCCESS"
        )

    def _newest_first(self, below: float = math.inf) -> Iterator[Write]:
        """Yield live committed writes, newest first, skipping the `_SUCCESS` check for superseded ones."""
        for write in reversed(self._begun()):
            if write.number < below and self._is_finished(write):
                yield write
                if write.hides_from < write.number:
                    below = write.hides_from

    def _live(self, below: float = math.inf) -> list[Write]:
        return sorted(self._newest_first(below))

    def _of_run(self, run_id: str) -> list[Write]:
        run_tag = _run_tag(run_id)
        return [
            write
            for write in self._begun()
            if write.run_tag == run_tag and self._is_finished(write)
        ]

    def _before(
        self, run_id: str, read: Callable[[Sequence[Write]], DataFrame]
    ) -> DataFrame:
        (run_write,) = self._selected(run_id)
        earlier_writes = self._live(below=run_write.number)
        return (
            read(earlier_writes)
            if earlier_writes
            else read([run_write]).filter("false")
        )

    def _last_number(self) -> int:
        return next((write.number for write in self._newest_first()), 0)

    def _selected(self, run_id: str | None = None) -> list[Write]:
        writes = self._of_run(run_id) if run_id else self._live()
        if not writes:
            run_suffix = f" of run {run_id!r}" if run_id else ""
            raise FileNotFoundError(
                f"{self.folder} holds no finished write{run_suffix}."
            )
        return writes

    def _write(
        self,
        df: DataFrame,
        kind: str,
        run_id: str | None = None,
        number: int | None = None,
    ) -> None:
        if run_id and self.has_run(run_id):
            return
        number = number or self._last_number() + 1
        folder_name = f"{number:09d}-{kind}-{_run_tag(run_id) if run_id else 'unnamed'}-{uuid.uuid4().hex[:8]}"
        new_write = _parse_write_folder(f"{self.folder}/{folder_name}")
        self._writer(df, number).parquet(new_write.folder)
        if self._known_writes is not None:
            self._known_writes = [
                *(
                    write
                    for write in self._known_writes
                    if write.number < new_write.hides_from
                ),
                new_write,
            ]

    def _merged(self, writes: Sequence[Write], *, is_whole: bool) -> DataFrame:
        return self._rows(writes).hint("rebalance")

    def _writer(self, df: DataFrame, number: int) -> DataFrameWriter:
        self._written_schema = df.schema
        return df.write.options(**ZSTD_PARQUET_OPTIONS).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )

    def _rows(self, writes: Sequence[Write]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._written_schema)
            if self._written_schema
            else self.spark.read
        )
        return reader.parquet(*(write.folder for write in writes))


class ValidatedTable(Table):
    """A table that quarantines rejected rows in a separate partition.

    Input rows must have a boolean `rejected` column. A single write stores both partitions, so the input
    is parsed once and they always stay consistent. Regular reads return only the accepted rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, folder)
        self.schema = schema

    def side(
        self,
        *,
        rejected: bool,
        run_id: str | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the rejected or accepted partition, optionally for one run. `schema` selects other stored columns."""
        return self._side(self._selected(run_id), rejected, schema or self.schema)

    def last_rejected(self, schema: StructType | str) -> DataFrame:
        """Read the rejected rows of the latest write with the given schema."""
        return self._side(self._selected()[-1:], True, schema)

    def _side(
        self, writes: Sequence[Write], rejected: bool, schema: StructType | str
    ) -> DataFrame:
        partition_paths = (
            f"{write.folder}/rejected={str(rejected).lower()}" for write in writes
        )
        return self.spark.read.schema(schema).parquet(
            *(path for path in partition_paths if exists(self.spark, path))
        )

    def _writer(self, df: DataFrame, number: int) -> DataFrameWriter:
        return super()._writer(df, number).partitionBy("rejected")

    def _rows(self, writes: Sequence[Write]) -> DataFrame:
        return self._side(writes, False, self.schema)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Key columns may be null.

    An upsert writes only the changed rows, sorted by key; reads merge them with the base (oldest) write.
    The table is compacted once it exceeds `compact_after` writes, which keeps reads cheap. A key's current
    row is the one written last or, if `newest_by` is set, the one with the highest value in that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        *,
        newest_by: str | None = None,
        compact_after: int = MAX_WRITES,
        rows_per_page: int = 2000,
    ) -> None:
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.newest_by = newest_by
        self.compact_after = compact_after
        self.rows_per_page = rows_per_page

    def upsert(self, df: DataFrame, run_id: str | None = None) -> None:
        """Upsert rows, which must be unique by key. A row with `_deleted` set to true deletes its key."""
        if not (run_id and self.has_run(run_id)):
            self.compact(self.compact_after)
            self.append(df, run_id)

    def rows_with(
        self, keys_df: DataFrame, *, before_run: str | None = None
    ) -> DataFrame:
        """Look up the rows matching `keys_df`, a materialized DataFrame of key columns that includes the first.

        Small lookups read one page per key, regardless of table size. Larger ones scan the table once,
        without a shuffle unless `keys_df` is too large to broadcast.
        """
        df = (
            self._before(before_run, super()._rows)
            if before_run
            else super()._rows(self._selected())
        )
        first_key_values = [
            value
            for (value,) in keys_df.select(self.keys[0])
            .distinct()
            .take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(first_key_values) <= _MAX_PUSHDOWN_KEYS:
            df = df.filter(_equals_any(self.keys[0], first_key_values))
        return _drop_tombstones(
            self._newest(
                lookup_join(
                    df, keys_df, keys_df.columns, match_nulls=True, how="left_semi"
                )
            )
        )

    def ever_written(self) -> DataFrame:
        """Scan current and superseded row versions without deduplicating, to find candidate keys for a lookup."""
        return _drop_tombstones(super()._rows(self._selected()))

    def _merged(self, writes: Sequence[Write], *, is_whole: bool) -> DataFrame:
        """Deduplicate the writes by key, retaining tombstones as long as older writes remain."""
        latest_df = self._newest(
            super()._rows(writes).repartitionByRange(*self.keys)
        ).drop("_write")
        return latest_df.filter("NOT _deleted") if is_whole else latest_df

    def _writer(self, df: DataFrame, number: int) -> DataFrameWriter:
        if "_deleted" not in df.columns:
            df = df.withColumn("_deleted", lit(False))
        sorted_df = df.withColumn("_write", lit(number)).sortWithinPartitions(
            *self.keys
        )
        return (
            super()
            ._writer(sorted_df, number)
            .option("parquet.page.row.count.limit", self.rows_per_page)
        )

    def _rows(self, writes: Sequence[Write]) -> DataFrame:
        base_write, *delta_writes = writes
        base_df = super()._rows([base_write])
        return _drop_tombstones(
            self._overlaid(base_df, super()._rows(delta_writes))
            if delta_writes
            else base_df
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [self.newest_by or "_write"])

    def _overlaid(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the base. Only changed keys are sorted; other base rows just go through an anti join."""

        def join_base_to_changes(how: str) -> DataFrame:
            return lookup_join(
                base_df,
                changes_df.select(*self.keys),
                self.keys,
                match_nulls=True,
                how=how,
            )

        candidates_df = (
            union_all([changes_df, join_base_to_changes("left_semi")])
            if self.newest_by
            else changes_df
        )
        return union_all(
            [join_base_to_changes("left_anti"), self._newest(candidates_df)]
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _deleted").drop("_write", "_deleted")


def _equals_any(column: str, values: Sequence[Any]) -> Column:
    """Build a balanced OR tree of null-safe equality predicates.

    Parquet can skip pages for each equality, whereas a long IN list only skips pages outside its min/max range.
    """
    if len(values) < 2:
        return col(column).eqNullSafe(values[0]) if values else lit(False)
    return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])
