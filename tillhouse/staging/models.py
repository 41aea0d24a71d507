"""Parse raw documents into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillhouse.functions.documents import (
    extract_scalar_text,
    build_string_schema,
    cast_json_value,
)
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.screening import documents
from tillhouse.sources.feeds import Feed, Field


def extract_raw_fields(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract the feed's fields as strings for all versions of each entity."""
    parsed_df = documents(
        raw_df, build_string_schema(field.path for field in feed.fields)
    )
    return parsed_df.select(
        feed.key.name,
        *(_field_text(field).alias(field.name) for field in feed.fields),
        "ingested_at",
    )


def _field_text(field: Field) -> Column:
    raw_value = col(f"document.{field.path}")
    return (
        extract_scalar_text(raw_value, "raw_data", field.path)
        if field.sql_type == "string"
        else raw_value
    )


def versions(raw_df: DataFrame, feed: Feed, *, strict: bool = False) -> DataFrame:
    """Return all versions of each entity as typed columns. A failed cast yields null, or raises if `strict`."""
    casts = {
        field.name: _cast_field(field, strict)
        for field in feed.fields
        if field.sql_type != "string"
    }
    return extract_raw_fields(raw_df, feed).withColumns(casts)


def _cast_field(field: Field, strict: bool) -> Column:
    raw_value = col(field.name)
    typed_value = cast_json_value(raw_value, field.sql_type)
    if not strict:
        return typed_value
    error_message = concat(
        lit(f"{field.path} does not fit {field.sql_type}: "), raw_value
    )
    return coalesce(
        typed_value, when(raw_value.isNotNull(), raise_error(error_message))
    )


def latest(versions_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the most recently ingested version of each id."""
    return get_latest_per_key(versions_df, [feed.key.name], ["ingested_at"])
