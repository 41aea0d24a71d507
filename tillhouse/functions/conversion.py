"""Cast strings to numbers and dates. Invalid input returns null instead of raising an error.

A plain cast is too lenient for feed data (it accepts "2024" and "2024-1-5 junk" as dates), so each
conversion validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, when

_UNSIGNED_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER = r"\A[+-]?[0-9]++\z"
_PLAIN_NUMBER = rf"\A[+-]?{_UNSIGNED_DECIMAL}\z"
_ANY_NUMBER = rf"\A\s*[+-]?{_UNSIGNED_DECIMAL}(?:[eE][+-]?[0-9]{{1,3}})?\s*\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def as_decimal(text: Column, sql_type: str) -> Column:
    """Parse a number with no exponent or whitespace as a decimal, rounding half away from zero."""
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast(sql_type))


def as_number(text: Column, sql_type: str) -> Column:
    """Parse a number in plain or scientific notation as a bigint or decimal, rounding half away from zero."""
    if sql_type == "bigint":
        return coalesce(
            text.try_cast("bigint"), as_number(text, "decimal(19,0)").try_cast("bigint")
        )
    return when(text.rlike(_ANY_NUMBER), text.try_cast(sql_type))


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def as_text(text: Column, max_length: int) -> Column:
    """Return the string if it has at most `max_length` code points, otherwise null."""
    return when(length(text) <= max_length, text)
