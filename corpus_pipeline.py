"""Turn raw documents into training shards: language ID, near-dedup, decontamination, mixing and sharding.

Each stage consumes the full output of the previous stage. All but the last return input rows unmodified,
including extra columns, and every stage returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillhouse.llm.decontamination import remove_contaminated
from tillhouse.llm.language import filter_by_language_score, fit_language_model
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.near_duplicates import remove_near_duplicates
from tillhouse.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, held_out, read_table
from tillhouse.llm.sharding import assign_shards, text_size, write_shards
from tillhouse.llm.words import word_count
from tillhouse.operators.scratch import materialize_with_cleanup
from tillhouse.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled training data."""
    return filter_by_language_score(docs, fit_language_model(docs.filter(~held_out())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates (80% five-word shingle similarity), keeping one lowest-id row per cluster."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Documents with no words are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents (up to three copies each) so every source, including null, meets its target word share."""
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), size=word_count("text")
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `shard` and `slot` columns for every row, including rows with null or duplicate text."""
    return assign_shards(
        docs,
        NUM_SHARDS,
        size=text_size("text"),
        key=xxhash64("text"),
        tiebreak=col("doc_id"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory, read back by the next stage,
    and cleaned up once the next stage's output has been written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder to write the shards to; it must not exist yet"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
