"""Test error-tolerant bulk loading of delimited files. The malformed lines are synthetic."""

import gzip
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.builders import create_df, values
from tests.comparison import assert_matches_sql
from tillhouse.definitions import get_standalone_sql
from tillhouse.sources.delimited import (
    DATE,
    INTEGER,
    Layout,
    get_rejected_lines,
    decimal,
    parse_valid_rows,
    preview,
    text,
)
from tillhouse.stores.layouts import LAYOUTS
from tillhouse.stores.loading import (
    load_files,
    run_bulk_load,
    skipped_lines,
    get_target_table,
)
from tillhouse.stores.reports import compute_item_return_rates

FIELDS = (("id", INTEGER), ("name", text(3)), ("price", decimal(7, 2)), ("day", DATE))
LAYOUT = Layout("articles", "bulk_articles", FIELDS)


def create_lines_df(spark, *lines):
    return create_df(spark, [(line,) for line in lines], "line_text string")


def test_tolerates_missing_and_extra_fields(spark):
    lines_df = create_lines_df(
        spark, "1|a|2.5|2024-02-29", "2|||", '3| "', "4|c|1.005||x|y", "-5|d|7", "|"
    )
    assert values(parse_valid_rows(lines_df, LAYOUT)) == [
        (None, None, None, None),
        (-5, "d", Decimal("7.00"), None),
        (1, "a", Decimal("2.50"), date(2024, 2, 29)),
        (2, None, None, None),
        (3, ' "', None, None),
        (4, "c", Decimal("1.01"), None),
    ]


def test_rejected_line_reports_first_invalid_field(spark):
    expected_rejects = [
        ("", None, None),
        ("1|a|100000.00|", "price", "100000.00"),
        ("1|a|1.00|2023-02-29", "day", "2023-02-29"),
        ("1|long|zz|", "name", "long"),
        ("9223372036854775808|a|1.00|", "id", "9223372036854775808"),
    ]
    lines_df = create_lines_df(spark, *(line for line, _, _ in expected_rejects))
    assert values(get_rejected_lines(lines_df, LAYOUT)) == sorted(expected_rejects)
    assert parse_valid_rows(lines_df, LAYOUT).isEmpty()


def test_supports_custom_separator(spark):
    valid_df = parse_valid_rows(
        create_lines_df(spark, "1\ta|b\t2.00\t", "1\tab\tc\t2.00\t"),
        replace(LAYOUT, separator="\t"),
    )
    assert values(valid_df) == [(1, "a|b", Decimal(2), None)]


def test_preview_shows_raw_fields(spark):
    assert (
        values(preview(create_lines_df(spark, *["x||3|4|5|6"] * 9)))
        == [("x", None, "3", "4", "5")] * 5
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_correct_for_split_and_compressed_files(
    warehouse, tmp_path, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    bad_line_nos = (1, 123, 300)
    content = line_end.join(
        "bad" if line_no in bad_line_nos else f"{line_no}|abc"
        for line_no in range(1, 301)
    ).encode()
    input_dir = tmp_path / "files" / LAYOUT.folder
    input_dir.mkdir(parents=True)
    (input_dir / "plain.dat").write_bytes(content)
    (input_dir / "zipped.dat.gz").write_bytes(gzip.compress(content))

    assert (
        load_files(warehouse, str(input_dir.parent), LAYOUT, line_end).count()
        == 2 * 297
    )
    assert values(skipped_lines(warehouse, LAYOUT)) == [
        (file, line_no, "bad", "id", "bad")
        for file in ("plain.dat", "zipped.dat.gz")
        for line_no in bad_line_nos
    ]


def test_bulk_load_is_idempotent_and_matches_reference_sql(
    warehouse, awkward_dir, tmp_path
):
    for layout in LAYOUTS:
        lines = pq.read_table(f"{awkward_dir}/{layout.table}.parquet")[
            "line_text"
        ].to_pylist()
        (tmp_path / layout.folder).mkdir()
        for name, part in (("a.dat", lines[:10]), ("b.dat", lines[10:])):
            (tmp_path / layout.folder / name).write_text(
                "".join(f"{line}\n" for line in part), encoding="utf-8"
            )

    run_bulk_load(warehouse, str(tmp_path))
    assert_matches_sql(
        run_bulk_load(warehouse, str(tmp_path)),
        get_standalone_sql("bulk_load_counts"),
        awkward_dir,
    )
    for layout, name in zip(
        LAYOUTS, ("sales", "returns", "customers", "items", "dates"), strict=True
    ):
        assert_matches_sql(
            get_target_table(warehouse, layout).read(),
            get_standalone_sql(f"store_{name}"),
            awkward_dir,
        )


def test_quantity_overflow_does_not_affect_return_rates_of_other_items(spark):
    max_bigint = 2**63 - 1
    sales_rows = [
        (1, 1, max_bigint),
        (1, 1, max_bigint),
        (2, 1, max_bigint),
        (2, 1, 4),
        (2, 2, -max_bigint),
        (3, 1, 1),
    ]
    rates_df = compute_item_return_rates(
        create_df(
            spark,
            sales_rows,
            "ss_item_sk bigint, ss_ticket_number bigint, ss_quantity bigint",
        ),
        create_df(
            spark,
            [(2, 1, 1, None), (3, 1, max_bigint, None)],
            "sr_item_sk bigint, sr_ticket_number bigint, sr_return_quantity bigint, sr_return_amt decimal(7,2)",
        ),
    )
    assert values(rates_df, "item_sk", "sold_quantity", "return_rate_pct") == [
        (1, None, None),
        (2, 4, 25),
        (3, 1, None),
    ]
