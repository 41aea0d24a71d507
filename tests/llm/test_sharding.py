"""Test that shards are balanced and their slots contiguous for any input."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.builders import values
from tests.llm.corpora import (
    BLANK_TEXTS,
    preserves_conflicting_columns,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.plans import get_plan_text
from tillhouse.llm.sharding import assign_shards, text_size, write_shards

TYPICAL_ROWS = [(doc_id, prose(doc_id, 1 + doc_id % 40)) for doc_id in range(3000)]


def shard(docs, num_shards):
    return assign_shards(
        docs,
        num_shards,
        size=text_size("text"),
        key=col("text"),
        tiebreak=col("doc_id"),
    )


def size(text):
    return len((text or "").encode()) + 16


def assert_balanced_and_contiguous(actual, input_rows, num_shards):
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(input_rows)
    by_shard = defaultdict(list)
    for row in actual:
        by_shard[row.shard].append(row)
    assert set(by_shard) <= set(range(num_shards))
    sizes = [size(text) for _, text in input_rows]
    mean = sum(sizes) / num_shards
    for shard_id in range(num_shards):
        assert sorted(row.slot for row in by_shard[shard_id]) == list(
            range(len(by_shard[shard_id]))
        )
        assert abs(
            sum(size(row.text) for row in by_shard[shard_id]) - mean
        ) <= 0.02 * mean + max(sizes)


def test_hot_key_is_split_deterministically_regardless_of_partitioning(spark):
    rows = TYPICAL_ROWS + [(doc_id, prose(-1, 30)) for doc_id in range(3000, 4500)]
    actual = shard(texts(spark, rows), 7).collect()
    assert_balanced_and_contiguous(actual, rows, 7)
    assert values(shard(texts(spark, reversed(rows)).repartition(5), 7)) == sorted(
        map(tuple, actual)
    )


def test_duplicate_rows_exceeding_shard_size_are_split(spark):
    rows = TYPICAL_ROWS[:300] + [(None, None)] * 3000
    assert_balanced_and_contiguous(
        shard(texts(spark, rows).repartition("text"), 4).collect(), rows, 4
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "same"),
        (2, "same"),
        (2, "same"),
        (None, "語"),
        (3, "long " * 200_000),
        *enumerate(BLANK_TEXTS),
    ]
    actual = shard(
        with_conflicting_columns(texts(spark, rows), "Shard", "slot"), 40
    ).collect()
    assert_balanced_and_contiguous(actual, rows, 40)
    assert len({row.shard for row in actual if row.text == "same"}) == 1
    assert preserves_conflicting_columns(actual)


def test_handles_empty_input_and_avoids_python_udfs(spark, capsys):
    sharded_df = shard(texts(spark, []), 3)
    assert sharded_df.collect() == []
    shard(texts(spark, TYPICAL_ROWS[:9]), 3).explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shard(texts(spark, TYPICAL_ROWS[:100]), 2),
        str(tmp_path / "shards"),
        rows_per_file=20,
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert 40 < len(slots) < 60 and slots == list(range(len(slots)))


def test_plan_size_is_bounded_with_thousands_of_ranges(spark):
    sharded_df = shard(texts(spark, TYPICAL_ROWS), 40)
    assert len(get_plan_text(sharded_df)) < 30_000
    actual = sharded_df.collect()
    assert_balanced_and_contiguous(actual, TYPICAL_ROWS, 40)
    filtered_df = sharded_df.filter("shard = 3 AND slot < 5")
    assert len(get_plan_text(filtered_df)) < 30_000
    assert values(filtered_df) == sorted(
        tuple(row) for row in actual if row.shard == 3 and row.slot < 5
    )
