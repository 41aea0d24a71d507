"""Count tokens with a cache keyed by content digest, so each text is encoded only once per tokenizer.

The cache is a Parquet dataset of (content digest, count), partitioned by the tokenizer's version digest.
Each run joins against the cache on digest, tokenizes the deduplicated cache misses, and appends their counts.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)

from tillhouse.llm.batches import Columns, map_batches, iter_text_chunks
from tillhouse.llm.rows import (
    with_representative_text,
    select_representatives,
    keyed_texts,
)
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize
from tillhouse.sources.folders import exists

_CACHE_SCHEMA = "digest binary, n_tokens long"

# Larger batches contain more duplicate words, which only need to be encoded once.
_CHUNKS_PER_BATCH = 8


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_folder: str,
    *,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `cached` (true for a cache hit) for each document.

    Before hashing and encoding, null text becomes an empty string and `normalise` is applied if provided.
    Texts are counted without truncation or added special tokens. Every input row produces an output row, including
    duplicate rows and those with null or duplicate ids. Empty input returns no rows. Other columns are ignored.

    The cache is append-only. Concurrent or repeated runs may write duplicate entries, which is harmless.
    """
    content = coalesce("text", lit(""))
    normalised = docs.select(
        "doc_id", (normalise(content) if normalise else content).alias("text")
    )
    digests = materialize(
        keyed_texts(normalised)
        .withColumns(
            {
                "n_bytes": octet_length("text").cast("long"),
                "digest": unhex(sha2("text", 256)),
            }
        )
        .drop("text")
    )

    spark = docs.sparkSession
    partition_path = f"{cache_folder}/tokenizer={vocabulary.version_digest()}"
    cache_entries = spark.read.schema(_CACHE_SCHEMA).parquet(
        *([partition_path] if exists(spark, partition_path) else [])
    )
    cached_counts = cache_entries.groupBy("digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
    lookup_results = materialize(
        select_representatives(digests, "digest").join(cached_counts, "digest", "left")
    )

    counts = lookup_results.filter("n_tokens IS NOT NULL").select(
        "digest", "n_tokens", lit(True).alias("cached")
    )
    num_distinct, num_hits = lookup_results.agg(count("*"), count("n_tokens")).first()
    if num_hits < num_distinct:
        misses = materialize(
            lookup_results.filter("n_tokens IS NULL").drop("n_tokens", "copies")
        )
        new_counts = materialize(
            _tokenize_cache_misses(
                with_representative_text(
                    normalised, misses, few=2 * num_hits > num_distinct
                ),
                vocabulary,
            )
        )
        new_counts.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    return lookup_join(digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _tokenize_cache_misses(misses: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_counter = None
        for batch in map(
            pa.concat_batches, batched(iter_text_chunks(batches), _CHUNKS_PER_BATCH)
        ):
            token_counter = token_counter or vocabulary.counter()
            yield {"digest": batch["digest"], "n_tokens": token_counter(batch["text"])}

    return map_batches(
        misses.select("digest", make_valid_utf8("text").alias("text")),
        tokenize_batches,
        _CACHE_SCHEMA,
    )
