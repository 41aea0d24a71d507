"""Profile data quality issues that staging silently ignores: schema drift and failed casts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_keys,
    struct,
    translate,
)

from tillhouse.functions.documents import cast_json_value
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.scratch import materialize
from tillhouse.operators.screening import documents
from tillhouse.sources.feeds import FEEDS, Feed, Field
from tillhouse.staging.layer import Staging
from tillhouse.staging.models import extract_raw_fields


def profile_document_keys(staging: Staging) -> DataFrame:
    """Report counts and first/last seen times per feed and top-level key, flagging keys that differ only by case."""
    raw_df = union_all(
        staging.raw(feed).select(
            lit(feed.table).alias("table_name"), "raw_data", "ingested_at"
        )
        for feed in FEEDS
    )
    key_stats_df = materialize(
        documents(raw_df, "map<string, string>")
        .withColumn("doc_key", explode(array_distinct(map_keys("document"))))
        .groupBy("table_name", "doc_key")
        .agg(
            count("*").alias("document_count"),
            expr("count_if(document[doc_key] IS NULL) AS null_values"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn(
            "folded_key", translate("doc_key", ascii_uppercase, ascii_lowercase)
        )
    )
    join_keys = ["table_name", "folded_key"]
    case_variants_df = key_stats_df.groupBy(*join_keys).agg(
        (count("*") > 1).alias("has_case_twin")
    )
    return lookup_join(key_stats_df, case_variants_df, join_keys).drop("folded_key")


def profile_type_conversions(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count missing, converted and failed values for each numeric or date field of a feed, across all versions."""

    def build_field_stats(field: Field) -> Column:
        non_null_count = count(field.name)
        converted_count = count(cast_json_value(col(field.name), field.sql_type))
        return struct(
            lit(feed.table).alias("table_name"),
            lit(field.path).alias("doc_key"),
            (count("*") - non_null_count).alias("absent"),
            converted_count.alias("converted"),
            (non_null_count - converted_count).alias("failed"),
        )

    field_stats = array(
        *(
            build_field_stats(field)
            for field in feed.fields
            if field.sql_type != "string"
        )
    )
    return (
        extract_raw_fields(raw_df, feed.without_long_text())
        .agg(field_stats.alias("fields"))
        .select(inline("fields"))
    )
