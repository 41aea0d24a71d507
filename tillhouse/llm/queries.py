"""Queries that run each corpus operator on a full table with production parameters and report per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.language import identify_languages, fit_language_model
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tillhouse.llm.neighbours import build_vector_index, nearest_neighbours
from tillhouse.llm.quality import classify_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import assign_shards, text_size
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.llm.words import word_count
from tillhouse.operators.scratch import materialize, create_scratch_folder

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the third of the documents held out from training. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts adjacent."""
    derived_columns = {
        "size": text_size("text"),
        "text_crc32": crc32("text"),
        "key": xxhash64("text"),
    }
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    records = materialize(texts.withColumns(derived_columns).drop("text"))
    sharded = assign_shards(
        records, NUM_SHARDS, size=col("size"), key=col("key"), tiebreak=col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = classify_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out(), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with cyclic source weights 5, 2, 1 and at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = plan_mix(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), size=col("size"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_vector_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    matches = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens and flag documents over the context length. By default the cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.read("byte_bpe_50k.json")
    token_counts = count_tokens(
        docs, vocabulary, cache_folder or create_scratch_folder(spark)
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80 percent similarity threshold on four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a duplicate 35-gram, and hash the remaining words."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    normalised_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
