"""Test that reports built from stored marts match their SQL definitions run on the raw feeds."""

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.catalog import all_queries
from tillhouse.definitions import get_standalone_sql
from tillhouse.periods import REPORT_DATE
from tillhouse.plans.layers import MODELS
from tillhouse.plans.transform import TransformRun
from tillhouse.reports.queries import approx_rfm_cut_points
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging


@pytest.fixture(scope="module")
def marts_dir(spark, awkward_dir, tmp_path_factory):
    """Return the root of a warehouse with no raw tables, so reports can only read from the marts."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    TransformRun(
        Staging.over_folder(spark, awkward_dir).parsed_once(),
        warehouse,
        REPORT_DATE,
        "all",
    ).rebuild(MODELS)
    return warehouse.root


@pytest.mark.parametrize(
    "name",
    [
        "category_product_leaderboard",
        "category_month_net_revenue",
        "daily_sales_calendar",
        "orders_with_returns",
        "return_reason_breakdown",
        "warehouse_stock_health",
        "low_stock_demand",
        "customer_rfm_segments",
        "segment_revenue_mix",
        "customer_cohort_retention",
    ],
)
def test_report_from_marts_matches_sql_definition(spark, marts_dir, awkward_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, marts_dir), get_standalone_sql(name), awkward_dir
    )


def test_rfm_cut_points_match_between_marts_and_raw_feeds(
    spark, marts_dir, awkward_dir
):
    assert (
        approx_rfm_cut_points(spark, marts_dir).collect()
        == approx_rfm_cut_points(spark, awkward_dir).collect()
    )
