"""Parse unquoted delimited text files so that a malformed line never affects other lines.

Spark's CSV modes cannot do this: DROPMALFORMED also drops lines with too few or too many fields, and PERMISSIVE
keeps malformed lines with nulls in them. Lines are therefore read as text, then split and cast here.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    nullifzero,
    split,
    transform,
    when,
)

from tillhouse.functions.conversion import as_date, as_decimal, as_integer, as_text
from tillhouse.operators.frames import repartition_small_scan
from tillhouse.operators.joins import lookup_join

# Source position of a line, from which its line number can be derived without scanning the files first.
POSITION_SCHEMA = "file_name string, block_start bigint, read_order bigint"

_NON_SEPARATOR_PLACEHOLDER = "<character>"


@dataclass(frozen=True)
class FieldType:
    """A field's type. `convert` returns null for invalid text; the `usual` regex matches only empty or valid text."""

    sql_type: str
    usual: str
    convert: Callable[[Column], Column] = field(compare=False)


INTEGER = FieldType("bigint", "[0-9]{0,18}+", as_integer)
DATE = FieldType(
    "date", "(?:[1-9][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]))?+", as_date
)


def decimal(precision: int, scale: int) -> FieldType:
    """Return a decimal field type. `scale` must be at least 1."""
    sql_type = f"decimal({precision},{scale})"
    fast_path_pattern = (
        rf"(?:-?+[0-9]{{0,{precision - scale}}}+\.[0-9]{{1,{scale}}}+)?+"
    )
    return FieldType(
        sql_type, fast_path_pattern, partial(as_decimal, sql_type=sql_type)
    )


def text(max_length: int) -> FieldType:
    """Return a string field type limited to `max_length` code points."""
    return FieldType(
        "string",
        f"{_NON_SEPARATOR_PLACEHOLDER}{{0,{max_length}}}+",
        partial(as_text, max_length=max_length),
    )


def columns(field_type: FieldType, names: str) -> list[tuple[str, FieldType]]:
    """Define consecutive fields of the same type from whitespace-separated names."""
    return [(name, field_type) for name in names.split()]


@dataclass(frozen=True)
class Layout:
    """The record layout of the files in one folder: their ordered fields and target table."""

    folder: str
    table: str
    fields: tuple[tuple[str, FieldType], ...]
    separator: str = "|"

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {field_type.sql_type}" for name, field_type in self.fields
        )

    @property
    def usual_line(self) -> str:
        """The fast-path regex for lines in which every field is present and is empty or matches its `usual` regex."""
        separator = re.escape(self.separator)
        fields_pattern = separator.join(
            field_type.usual for _, field_type in self.fields
        )
        return rf"\A{fields_pattern}(?:{separator}|\z)".replace(
            _NON_SEPARATOR_PLACEHOLDER, f"[^{separator}]"
        )


def read_lines(
    spark: SparkSession, folder: str, line_separator: str = "\n"
) -> DataFrame:
    """Read every line of the files in a folder, including empty lines, as `line_text` with its source position."""
    return spark.read.text(folder, lineSep=line_separator).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )


def read_archived_lines(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read archived lines, with their file names and line numbers, from `<folder>/<table>.parquet`."""
    reader = spark.read.schema("file_name string, line_no bigint, line_text string")
    return repartition_small_scan(reader.parquet(f"{folder}/{layout.table}.parquet"))


def with_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Replace the source position in `lines` with `line_no`, the 1-based line number within the file.

    `all_lines` must hold the position of every line from the same read. It is aggregated to one row per file
    block, which avoids sorting a large file.
    """
    block_keys = ["file_name", "block_start"]
    running_line_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = all_lines.groupBy(*block_keys).agg(
        (running_line_count - F.max("read_order")).alias("shift")
    )
    numbered = lookup_join(lines, offsets, block_keys).withColumn(
        "line_no", expr("read_order + shift")
    )
    return numbered.drop("block_start", "read_order", "shift")


def _parts(separator: str, num_fields: int) -> Column:
    """Split `line_text` into its first `num_fields` fields, followed by the unsplit remainder."""
    return split("line_text", re.escape(separator), num_fields + 1)


def preview(
    lines: DataFrame, *, separator: str = "|", fields: int = 5, rows: int = 5
) -> DataFrame:
    """Return the leading fields of a few lines as raw strings, for inspecting files before loading them."""
    split_lines = lines.limit(rows).select(_parts(separator, fields).alias("parts"))
    return split_lines.selectExpr(
        *(
            f"nullif(get(parts, {index}), '') AS field_{index + 1}"
            for index in range(fields)
        )
    )


def _first_invalid_field(layout: Layout) -> Column:
    """Return the 1-based index of the first invalid field in `line_text`, or null if all are valid.

    A fast-path regex accepts nearly every line. Only the rest are validated field by field, so a query that
    selects a few columns avoids the cost of casting the others.
    """
    indices_by_type: dict[FieldType, list[int]] = {}
    for index, (_, field_type) in enumerate(layout.fields):
        indices_by_type.setdefault(field_type, []).append(index)

    def is_invalid(value: Column, index: Column) -> Column:
        checks = (
            when(index.isin(indices), field_type.convert(value).isNull())
            for field_type, indices in indices_by_type.items()
        )
        return (value != "") & coalesce(*checks)

    first_invalid = array_position(
        transform(_parts(layout.separator, len(layout.fields)), is_invalid), True
    )
    return when(
        ~col("line_text").rlike(layout.usual_line),
        nullifzero(first_invalid).cast("int"),
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the layout's typed columns, a `rejected` flag, and the first invalid field as `bad_column` and `bad_value`.

    A line is rejected if it is empty or has an invalid field. Missing fields become null, and extra
    fields are ignored. Only rejected lines keep their `line_text`.
    """
    rejected_expr = "(bad_place IS NOT NULL OR line_text = '')"
    quoted_names = ", ".join(f"'{name}'" for name in layout.names)
    cast_exprs = (
        f"try_cast(nullif(get(parts, {index}), '') AS {field_type.sql_type}) AS `{name}`"
        for index, (name, field_type) in enumerate(layout.fields)
    )
    checked_lines = lines.withColumn("bad_place", _first_invalid_field(layout))
    return checked_lines.withColumn(
        "parts", _parts(layout.separator, len(layout.fields))
    ).selectExpr(
        *(name for name in lines.columns if name != "line_text"),
        *cast_exprs,
        f"if({rejected_expr}, line_text, NULL) AS line_text",
        f"try_element_at(array({quoted_names}), bad_place) AS bad_column",
        "try_element_at(parts, bad_place) AS bad_value",
        f"{rejected_expr} AS rejected",
    )


def parse_valid_rows(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return typed rows for the lines that pass validation."""
    return parse_lines(lines, layout).filter("NOT rejected").select(*layout.names)


def get_rejected_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that fail validation, with their `bad_column` and `bad_value`."""
    return (
        parse_lines(lines, layout)
        .filter("rejected")
        .select(*lines.columns, "bad_column", "bad_value")
    )
