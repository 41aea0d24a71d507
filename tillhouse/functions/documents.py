"""Parse and serialize JSON."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.functions.conversion import as_date, as_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Generated randomly per process so that it cannot collide with document content.
_END_SENTINEL = uuid.uuid4().hex[:16]

# Match unquoted numeric fields that may lose precision as a double: 17 or more characters, or a large exponent.
_IS_LONG = r"-?[0-9](?:[0-9.]{16}|[0-9.]*+[eE][+-]?[0-9]{2})"
_LONG_NUMBER = rf"(?={_IS_LONG})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*[,}}])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_LONG_NUMBER = (
    rf'\G((?:{_STRING}|[^":]++|:(?!\s*{_LONG_NUMBER}))*+:\s*+)({_LONG_NUMBER})'
)


def build_string_schema(paths: Iterable[str]) -> str:
    """Build a struct schema with a string field at each dotted path."""
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key, _, subpath = path.partition(".")
        subpaths_by_key.setdefault(key, []).extend([subpath] if subpath else [])
    fields = (
        f"`{key}`: {build_string_schema(subpaths) if subpaths else 'string'}"
        for key, subpaths in subpaths_by_key.items()
    )
    return f"struct<{', '.join(fields)}>"


def parse_json_values(text: Column, schema: str) -> Column:
    """Parse JSON text for `extract_single_object`. Keys are case-sensitive; those not in `schema` are ignored.

    Spark's parser stops after the first complete value and would accept `{"a": 1} junk`. The text is
    therefore parsed as an array element followed by a sentinel, which is only reached if the value
    has no trailing content.
    """
    schema_with_sentinel = schema.replace(
        "struct<", "struct<_end: string, ", 1
    ).replace(", >", ">")
    json_array = concat(
        lit("["), _quote_long_numbers(text), lit(f',{{"_end":"{_END_SENTINEL}"}}]')
    )
    return from_json(json_array, f"array<{schema_with_sentinel}>", _STRICT_JSON_OPTIONS)


def _quote_long_numbers(text: Column) -> Column:
    """Quote long numbers to preserve precision, since Spark converts unquoted decimals to strings via double."""
    return when(
        text.rlike(rf":\s*{_IS_LONG}"),
        regexp_replace(text, _UP_TO_LONG_NUMBER, '$1"$2"'),
    ).otherwise(text)


def extract_single_object(parsed_col: str) -> Column:
    """Extract the document from a `parse_json_values` column; null unless the input was exactly one JSON object."""
    return expr(
        f"if(size({parsed_col}) = 2 AND get({parsed_col}, 1)['_end'] = '{_END_SENTINEL}', get({parsed_col}, 0), NULL)"
    )


def extract_scalar_text(text: Column, json_col: str, path: str) -> Column:
    """Return the `text` parsed at `path`, or null if the JSON value there is an array or an object.

    Once parsed as text, these are indistinguishable from strings containing JSON, so the few values that
    start with `[` or `{` have their type checked against the original document.
    """
    value_type = schema_of_variant(
        try_variant_get(try_parse_json(json_col), f"$.{path}", "variant")
    )
    return when(
        ~(text.startswith("[") | text.startswith("{"))
        | coalesce(value_type == "STRING", lit(True)),
        text,
    )


def cast_json_value(text: Column, sql_type: str) -> Column:
    """Cast a JSON value to its declared type. Quoted and unquoted numbers are treated the same."""
    if sql_type == "string":
        return text
    return as_date(text) if sql_type == "date" else as_number(text, sql_type)


def to_json_scalar(value: Column) -> Column:
    """Serialize a scalar to JSON: strings and dates quoted, numbers unquoted, null as `null`."""
    json_array = to_json(array(value))
    return substr(json_array, lit(2), length(json_array) - 2)
