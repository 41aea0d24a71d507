"""Test table storage size and publishing cost. All rows are synthetic."""

from pathlib import Path

from tests.builders import customer, return_row, build_staging, values
from tests.plans import plans_written
from tillhouse.plans import publish
from tillhouse.sources.feeds import CUSTOMERS, RETURNS


def test_hash_keys_compress_to_under_20_bytes_per_row(spark, warehouse):
    table = warehouse.table("vault", "keys")
    table.append(spark.range(0, 50_000, 1, 1).selectExpr("md5(string(id)) AS key"))
    assert (
        sum(file.stat().st_size for file in Path(table.folder).rglob("*.parquet"))
        < 50_000 * 20
    )


def test_views_without_long_text_are_published_from_materialized_copies(
    spark, warehouse, tmp_path, monkeypatch
):
    view_names = ("stg_customers", "stg_returns")
    monkeypatch.setattr(publish, "TABLES_BY_LAYER", {"staging": view_names})
    rows_by_feed = {
        CUSTOMERS: [
            customer(1, "2025-06-01"),
            customer(1, "2025-06-02", phone=None),
            customer(None, "2025-06-01"),
        ],
        RETURNS: [return_row("r1", "2025-06-03")],
    }
    staging = build_staging(spark, rows_by_feed)
    for feed in rows_by_feed:
        staging.working_copy(feed)
    with plans_written() as plans:
        locations = publish.publish_warehouse(
            staging, warehouse, str(tmp_path / "public")
        )
    for name in view_names:
        published = publish.read_published(spark, locations["staging", name])
        assert "Exchange" not in plans[name]
        assert (published.dtypes, values(published)) == (
            staging.view(name).dtypes,
            values(staging.view(name)),
        )
