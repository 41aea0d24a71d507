"""Detect and remove training documents that contain benchmark passages, using the positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_set,
    expr,
    greatest,
    sort_array,
    struct,
)

from tillhouse.llm.positional_index import (
    build_positional_index,
    find_passages,
    indexed_documents,
)
from tillhouse.llm.rows import ROW_KEY, exclude_by_row_key
from tillhouse.operators.scratch import (
    repartition_by_row_count,
    materialize_with_cleanup,
)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slack: int = 0
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, matched word `spans`, matched word count `n_hit`, and `item_ids`.

    A match is `window` consecutive words of a benchmark item, or all words of a shorter item, with up to
    `slack` inserted words. IDs are returned as strings and sorted lexicographically.

    Null and empty texts have zero words. Items with a null ID still match but are omitted from `item_ids`,
    which is deduplicated. Every input row produces an output row, including duplicate rows and those with null
    or duplicate IDs. Empty input returns no rows, and an empty benchmark matches nothing. Other columns are ignored.
    """
    index = build_positional_index(docs)
    matches_df = (
        find_passages(index, benchmark, window=window, slack=slack)
        .groupBy("segment", "number")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        indexed_documents(index)
        .join(matches_df, ["segment", "number"], "left")
        .withColumns(
            {
                name: sort_array(coalesce(name, array()))
                for name in ("spans", "item_ids")
            }
        )
        .select(
            "doc_id",
            "n_words",
            "spans",
            _count_covered_words("spans").alias("n_hit"),
            "item_ids",
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, slack: int = 0
) -> DataFrame:
    """Return the documents in which `detect_contamination` finds no match, with all columns unchanged."""

    def find_contaminated_keys() -> DataFrame:
        matches_df = find_passages(
            build_positional_index(docs), benchmark, window=window, slack=slack
        )
        return repartition_by_row_count(
            matches_df.select(*ROW_KEY).distinct(), matches_df.count()
        )

    return exclude_by_row_key(
        docs, materialize_with_cleanup(docs.sparkSession, find_contaminated_keys)
    )


def _count_covered_words(sorted_spans_col: str) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        word_count = acc.words + max_end - greatest(acc.reach, span.start)
        return struct(word_count.alias("words"), max_end.alias("reach"))

    return aggregate(
        sorted_spans_col, expr("struct(0L AS words, 0L AS reach)"), merge_span
    ).words
