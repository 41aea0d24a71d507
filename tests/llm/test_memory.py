"""Test the corpus operators' off-heap executor overhead: idle workers, read buffers and small files."""

import os
import platform
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.builders import create_df, values
from tests.llm.corpora import prose, replace_words, texts
from tillhouse.llm.batches import map_chunks, make_text_udf
from tillhouse.llm.decontamination import remove_contaminated
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.near_duplicates import remove_near_duplicates
from tillhouse.llm.words import word_count
from tillhouse.operators import scratch

VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc is asked to return memory."
)
@pytest.mark.parametrize("as_column", [False, True])
def test_idle_worker_releases_array_memory(spark, as_column):
    def get_rss_mb(pid):
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            >> 20
        )

    def allocate_arrays(chunk):
        arrays = [np.ones(64 << 10, dtype=np.uint8) for _ in range(2048)]
        # Keep some arrays alive across the 128 MB so the allocator cannot simply trim the top of the heap.
        sys.surviving_arrays = arrays[63::64]
        return {"pid": [os.getpid()], "busy_mb": [get_rss_mb(os.getpid())]}

    docs = texts(spark, [(1, "a")])
    schema = "pid long, busy_mb long"
    if as_column:
        result_df = docs.select(
            make_text_udf(spark, allocate_arrays, schema)("text").alias("result")
        ).select("result.*")
    else:
        result_df = map_chunks(docs, allocate_arrays, schema)
    ((pid, busy_mb),) = result_df.collect()
    assert get_rss_mb(pid) < busy_mb - 96


@pytest.mark.parametrize(
    ("own_key", "expected"),
    [
        (None, "false"),
        (VECTORED_IO_KEY, "true"),
        (f"spark.hadoop.{VECTORED_IO_KEY}", None),
    ],
)
def test_vectored_io_is_disabled_unless_explicitly_enabled(spark, own_key, expected):
    session = spark.newSession()
    if own_key:
        session.conf.set(own_key, "true")
    fit_language_model(create_df(session, [], "lang string, text string"))
    assert session.conf.get(VECTORED_IO_KEY, None) == expected


@pytest.fixture
def narrow_files(configure, monkeypatch):
    """Record the file count of each written table that has no array columns, with partition coalescing disabled."""
    file_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        if not any(dtype.startswith("array") for _, dtype in writer._df.dtypes):
            file_counts.append(len(list(Path(path).glob("part-*"))))

    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return file_counts


def test_near_dedup_writes_small_tables_as_one_file(spark, narrow_files):
    rows = [(n, prose(n, 100)) for n in range(30)] + [
        (30 + n, replace_words(prose(n, 100), 50)) for n in range(30)
    ]
    assert sorted(values(remove_near_duplicates(texts(spark, rows)), "doc_id")) == [
        (n,) for n in range(30)
    ]
    assert set(narrow_files) == {1}


def test_decontamination_writes_small_match_table_as_one_file(spark, narrow_files):
    docs = texts(spark, [(n, prose(n, 20)) for n in range(31)])
    benchmark = create_df(
        spark, [(n, prose(n, 20)) for n in range(30)], "item_id long, text string"
    )
    assert values(remove_contaminated(docs, benchmark), "doc_id") == [(30,)]
    assert narrow_files[-1] == 1


def test_mixing_writes_at_most_one_file_per_source_for_small_input(spark, narrow_files):
    docs = texts(spark, [(n, prose(n, n)) for n in range(1, 41)]).withColumn(
        "source", expr("string(doc_id % 2)")
    )
    mixed_df = mix_sources(docs, cyclic_weights(docs, [1]), size=word_count("text"))
    assert values(
        mixed_df.groupBy("source").agg(F.sum(word_count("text")).alias("words")),
        "words",
    ) == [(410,), (410,)]
    # Spark writes a file for the first partition even if it is empty.
    assert max(narrow_files) <= 2 + 1


def test_narrow_table_file_count_scales_with_row_count(spark):
    materialized_df = scratch.materialize(
        scratch.repartition_by_row_count(spark.range(0, 300_000, 1, 20), 300_000)
    )
    assert (len(materialized_df.inputFiles()), materialized_df.distinct().count()) == (
        5,
        300_000,
    )
