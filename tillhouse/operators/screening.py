"""Identify rows that contain a valid JSON object, parsing each payload only once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tillhouse.functions.documents import parse_json_values, extract_single_object

EMPTY_KEY_SCHEMA = "struct<>"


def screen(raw_df: DataFrame, schema: str = EMPTY_KEY_SCHEMA) -> DataFrame:
    """Parse `raw_data` with `schema` into a `document` column, which is null if the payload is not a JSON object.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse the
    payload again. It cannot push the filter below a generator, so the parse is wrapped in `explode`.
    """
    parsed_df = raw_df.withColumn(
        "_values", explode(array(parse_json_values(col("raw_data"), schema)))
    )
    return parsed_df.select(
        *raw_df.columns, extract_single_object("_values").alias("document")
    )


def documents(raw_df: DataFrame, schema: str = EMPTY_KEY_SCHEMA) -> DataFrame:
    """Return the rows that contain a valid JSON object, with the parsed `document` column."""
    return screen(raw_df, schema).filter("document IS NOT NULL")
