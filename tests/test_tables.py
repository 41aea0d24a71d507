"""Test table storage: atomic writes, idempotency, upserts and intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.builders import create_df, values
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.scratch import materialize, scratch_scope
from tillhouse.sources import tables
from tillhouse.sources.tables import KeyedTable
from tillhouse.sources.warehouse import Warehouse


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_append_is_idempotent_per_run_id(spark, warehouse):
    table = warehouse.table("raw", "numbers")
    for run_id in ("run/1", "run/1", "run_1", None, None):
        table.append(spark.range(1), run_id)
    assert table.read().count() == 4
    assert (table.read_before("run/1").count(), table.read_before("run_1").count()) == (
        0,
        1,
    )


def test_compaction_preserves_rows_and_run_history(spark, warehouse):
    table = warehouse.table("live", "numbers")
    for batch_id in (0, 1, 2, 0):
        table.compact(max_writes=2)
        table.append(spark.range(batch_id, batch_id + 1), f"batch {batch_id}")
    assert values(table.read()) == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1


def test_reading_missing_table_raises(warehouse):
    table = warehouse.table("marts", "nothing")
    assert table.read_if_exists() is None
    with pytest.raises(FileNotFoundError, match="no finished write"):
        table.read()


def test_replacing_table_from_itself_preserves_snapshot_for_readers(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    reopened = Warehouse(spark, warehouse.root)
    assert values(reopened.table("marts", "numbers").read()) == [(10,), (11,)]
    assert values(snapshot_df) == [(0,), (1,)]
    assert [
        Path(urlparse(folder).path) for folder in reopened.superseded_folders()
    ] == [get_input_files(snapshot_df)[0].parent]


def test_failed_write_is_not_visible_and_can_be_retried(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(1), "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99).isNull()), "second"
        )
    assert not table.has_run("second")
    assert table.read().count() == 1
    table.replace(spark.range(100), "second")
    assert table.read().count() == 100


def test_write_without_success_marker_is_not_visible(spark, warehouse):
    table = warehouse.table("vault", "numbers")
    table.append(spark.range(1), "finished")
    table.append(spark.range(5), "stopped")
    uncommitted_dir = get_input_files(table.written_by("stopped"))[0].parent
    (uncommitted_dir / "_SUCCESS").unlink()
    assert table.read().count() == 1
    assert table.superseded_folders() == []

    table.append(spark.range(5), "stopped")
    assert table.read().count() == 6
    assert [Path(urlparse(folder).path) for folder in table.superseded_folders()] == [
        uncommitted_dir
    ]


def test_rejected_rows_are_stored_separately(spark, warehouse):
    table = warehouse.screened_table("raw", "numbers", "id bigint")
    table.append(spark.range(3).withColumn("rejected", col("id") == 1), "mixed")
    table.append(spark.range(7, 8).withColumn("rejected", lit(False)), "clean")
    assert values(table.read()) == [(0,), (2,), (7,)]
    assert values(table.side(rejected=True)) == [(1,)]
    assert values(table.side(rejected=True, run_id="clean")) == []


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_updates_and_deletes_by_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=compact_after)
    batches = [
        [(1, "a", False), (2, "b", False), (3, "c", False), (None, "d", False)],
        [(1, None, True), (None, "e", False)],
        [(2, None, True), (4, "f", False)],
        [(1, "g", False)],
    ]
    for i, rows in enumerate(batches + batches):
        table.upsert(
            create_df(spark, rows, "key int, text string, _deleted boolean"),
            f"merge {i % len(batches)}",
        )
    assert values(table.read()) == [(None, "e"), (1, "g"), (3, "c"), (4, "f")]
    lookup_keys_df = create_df(spark, [(1,), (2,), (None,)], "key int")
    assert values(table.rows_with(lookup_keys_df)) == [(None, "e"), (1, "g")]
    assert values(table.rows_with(lookup_keys_df, before_run="merge 2")) == [
        (None, "e"),
        (2, "b"),
    ]
    assert bool(table.superseded_folders()) == (compact_after == 2)


def test_upsert_with_ordering_column_ignores_stale_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by="version")
    for rows in ([(1, 5), (2, 5), (3, 5)], [(1, 4), (2, 7)], [(2, 6), (3, 5)]):
        table.upsert(create_df(spark, rows, "key int, version int"))
    assert values(table.read()) == [(1, 5), (2, 7), (3, 5)]


def test_minor_compaction_merges_small_upserts_and_preserves_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    table.upsert(spark.range(20_000).selectExpr("id", "md5(string(id)) AS text"))
    (base_snapshot_dir,) = table.current_folders()
    for i in range(6):
        table.upsert(
            create_df(
                spark,
                [(i, "new", i % 2 == 0)],
                "id long, text string, _deleted boolean",
            )
        )
    assert (
        table.current_folders()[0] == base_snapshot_dir
        and len(table.current_folders()) <= 4
    )
    assert values(table.read().filter("id < 6")) == [(1, "new"), (3, "new"), (5, "new")]
    assert table.read().count() == 19_997


def test_sole_writer_lists_table_once_regardless_of_history_size(
    spark, warehouse, monkeypatch
):
    for version in range(1, 10_001):
        version_dir = Path(
            warehouse.folder("live", "numbers"), f"{version:09d}-replace-old-0"
        )
        version_dir.mkdir(parents=True)
        (version_dir / "_SUCCESS").touch()
    table = Warehouse(spark, warehouse.root, sole_writer=True).table("live", "numbers")
    with monkeypatch.context() as patch:
        patch.delattr(tables, "glob")
        patch.delattr(tables, "exists")
        table.replace(spark.range(1), "first")
        for run_id in ("second", "second"):
            table.append(table.read(), run_id)
    assert warehouse.table("live", "numbers").read().count() == 2


def test_intermediate_tables_persist_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_files = get_input_files(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        scoped_files = get_input_files(scoped_df)
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir)
            for file in unscoped_files + scoped_files
        )
    assert all(file.exists() for file in unscoped_files)
    assert not any(file.exists() for file in scoped_files)


def test_materialize_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(spark.range(1))
