"""Boundary tests for conversions, hashes, measures and labels. Malformed values are synthetic."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import array, col

from tests.builders import parse_timestamp, create_df
from tillhouse.functions.conversion import (
    as_date,
    as_decimal,
    as_integer,
    as_number,
    as_text,
)
from tillhouse.functions.documents import to_json_scalar, build_string_schema
from tillhouse.functions.hashing import hash_diff, hash_key
from tillhouse.functions.labels import (
    customer_segment,
    performance_tier,
    stock_flags,
    value_tier,
)
from tillhouse.functions.load_times import first_load_day, load_time
from tillhouse.functions.measures import percent

A, B, C = "a", "b", "c"


def md5_hex(text):
    return md5(text.encode()).hexdigest()


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input key in `expected` (a scalar or tuple) to its value."""

    def assert_expression(schema, expression, expected):
        rows = [
            inputs if isinstance(inputs, tuple) else (inputs,) for inputs in expected
        ]
        actual = [
            row[0]
            for row in create_df(spark, rows, schema).select(expression).collect()
        ]
        assert dict(zip(expected, actual)) == expected

    return assert_expression


def test_as_integer_accepts_only_sign_and_digits_within_64_bits(check):
    valid = {"+7": 7, "-0": 0, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys([str(2**63), "1.0", " 1", "1\n", "-", "1e3", "٣", None])
    check("a string", as_integer(col(A)), valid | invalid)


def test_as_decimal_rounds_before_range_check(check):
    valid = {
        "99999.994": Decimal("99999.99"),
        "-0.005": Decimal("-0.01"),
        ".5": Decimal("0.50"),
        "3.": Decimal(3),
    }
    invalid = dict.fromkeys(["99999.995", "1e2", "1,5", ".", "NaN"])
    check("a string", as_decimal(col(A), "decimal(7,2)"), valid | invalid)


def test_as_number_rounds_half_away_from_zero_and_accepts_scientific_notation(check):
    valid = {
        "2.5": 3,
        "-2.5": -3,
        "1.0E3": 1000,
        " 12 ": 12,
        "9007199254740993": 9007199254740993,
    }
    invalid = dict.fromkeys(
        ["9223372036854775807.5", "1e-999999999", "true", "many", ""]
    )
    check("a string", as_number(col(A), "bigint"), valid | invalid)


def test_as_date_accepts_only_valid_iso_dates(check):
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-1",
            "2024",
            "2024-01-05 junk",
            "2024-01-05T00:00",
            "0000-01-01",
        ]
    )
    check("a string", as_date(col(A)), {"2024-02-29": date(2024, 2, 29)} | invalid)


def test_text_length_counts_code_points(check):
    check("a string", as_text(col(A), 1), {"\U0001f600": "\U0001f600", "é": None})


def test_hash_keys(check):
    check("a bigint", hash_key(A), {2**40: md5_hex(str(2**40)), None: None})
    check(
        "a string, b bigint",
        hash_key(A, B),
        {("ö ", 1): md5_hex(md5_hex("ö ") + md5_hex("1")), ("o", None): None},
    )


def test_hash_diff_options(check):
    schema = "a string, b decimal(10,2)"
    half = Decimal("0.5")
    check(
        schema,
        hash_diff([A, B], null_as_empty=False),
        {("x", half): md5_hex("x0.50"), ("x", None): None},
    )
    check(schema, hash_diff([A, B], null_as_empty=True), {("x", None): md5_hex("x")})
    check(
        schema,
        hash_diff([A, B], null_as_empty=True, separator="|"),
        {(None, half): md5_hex("|0.50")},
    )


def test_load_cutoff_is_inclusive(check):
    expected = {
        parse_timestamp("2025-03-31 00:00"): parse_timestamp("2025-03-31 23:00"),
        parse_timestamp("2025-03-31 23:00"): parse_timestamp("2025-03-31 23:00"),
        parse_timestamp("2025-03-31 23:00:00.000001"): parse_timestamp(
            "2025-04-01 23:00"
        ),
        parse_timestamp("2025-03-09 02:30"): parse_timestamp("2025-03-09 23:00"),
    }
    check("a timestamp_ntz", load_time(first_load_day(col(A))), expected)


def test_percentages_are_rounded_once(check):
    cases = {
        ("1", "800"): "0.13",
        ("-1", "800"): "-0.13",
        ("1", "-3"): "-33.33",
        ("499999.99", "1e10"): "0.00",
    }
    expected = {
        (Decimal(part), Decimal(total)): Decimal(result)
        for (part, total), result in cases.items()
    }
    check(
        "a decimal(20,2), b decimal(20,2)",
        percent(col(A), col(B)),
        expected | {(Decimal(1), Decimal(0)): None},
    )


def test_customer_segment_uses_first_matching_rule(check):
    expected = {
        (999, 4, 4): "Champions",
        (0, 3, 4): "Loyal Customers",
        (30, 2, 4): "Recent Customers",
        (181, 2, 4): "Big Spenders",
        (181, 4, 2): "At Risk",
        (180, 1, 1): "Occasional Buyers",
        (None, 1, 1): "Occasional Buyers",
    }
    check("a int, b int, c int", customer_segment(col(A), col(B), col(C)), expected)


def test_tier_boundaries(check):
    tier_by_amount = {
        400: "High Value",
        399: "Mid Value",
        150: "Mid Value",
        149: "Low Value",
        None: "Low Value",
    }
    check("a int", value_tier(col(A)), tier_by_amount)
    check(
        "a int",
        performance_tier(col(A)),
        {1: "Category Leader", 3: "Top 3", 10: "Top 10", 11: "Standard"},
    )


def test_stock_flag_boundaries(check):
    expected = {
        -1: [0, 1, 0],
        0: [1, 1, 0],
        19: [0, 1, 0],
        20: [0, 0, 1],
        None: [0, 0, 0],
    }
    check("a int", array(*stock_flags(col(A)).values()), expected)


def test_scalars_serialize_to_json(check):
    check(
        "a string", to_json_scalar(col(A)), {'say "hi"': '"say \\"hi\\""', None: "null"}
    )
    check("a date", to_json_scalar(col(A)), {date(2025, 1, 2): '"2025-01-02"'})


def test_builds_nested_schema_from_dotted_paths():
    assert (
        build_string_schema(["a", "b.c", "b.d"])
        == "struct<`a`: string, `b`: struct<`c`: string, `d`: string>>"
    )
