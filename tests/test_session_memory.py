"""Test what multi-step jobs accumulate in the driver JVM: freed native memory and query plan strings."""

import json
import os
import platform
from bisect import bisect_right
from pathlib import Path

import pytest
from pyspark.sql.functions import struct

from tests.builders import values
from tests.plans import get_plan_text
from tillhouse import session
from tillhouse.operators.scratch import materialize
from tillhouse.operators.slicing import count_cuts


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc is asked to return memory."
)
def test_materialize_releases_freed_native_memory(spark):
    def get_rss_mb():
        pages = (
            Path(f"/proc/{spark._jvm.ProcessHandle.current().pid()}/statm")
            .read_text()
            .split()[1]
        )
        return int(pages) * os.sysconf("SC_PAGE_SIZE") >> 20

    materialize(spark.range(0, 1, 1, 1))
    unsafe = spark._jvm.org.apache.spark.unsafe.Platform
    allocate = unsafe.allocateMemory
    fill = unsafe.setMemory
    free = unsafe.freeMemory
    block_size = 100 << 10
    blocks = [allocate(block_size) for _ in range(3072)]
    for block in blocks:
        fill(None, block, block_size, 1)
    # Retain scattered blocks to fragment the 300 MB, so the allocator cannot just trim the top of the heap.
    retained_blocks = set(blocks[63::64])
    for block in set(blocks) - retained_blocks:
        free(block)
    rss_before = get_rss_mb()
    materialize(spark.range(0, 1, 1, 1))
    rss_after = get_rss_mb()
    for block in retained_blocks:
        free(block)
    assert rss_after < rss_before - 150


def test_materialize_succeeds_when_jvm_lacks_trim_command(spark, monkeypatch):
    monkeypatch.setattr(session, "_TRIM_COMMAND", "noSuchCommand")
    assert values(materialize(spark.range(2))) == [(0,), (1,)]


def test_count_cuts_searches_all_boundaries_without_inlining_them_in_plan(spark):
    start = 10**17
    cuts = range(start + 1, start + 60_001, 3)
    positions_df = spark.range(start, start + 60_010, 7).withColumn(
        "position", struct("id")
    )
    result_df = count_cuts(
        positions_df,
        "position",
        [json.dumps({"id": cut}) for cut in cuts],
        "cuts",
        in_plan=False,
    )
    assert values(result_df, "id", "cuts") == [
        (n, bisect_right(cuts, n)) for n in range(start, start + 60_010, 7)
    ]
    assert len(get_plan_text(result_df)) < 30_000
