"""Test that every query with a SQL definition matches its columns, types and rows exactly."""

import pytest

from tests.awkward_tables import write_empty_tables
from tests.comparison import assert_matches_sql, submit_checks
from tillhouse.catalog import all_queries, describe_query
from tillhouse.definitions import get_standalone_sql

# Approximate queries, ML models, sampled output and the published catalogue are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_category_buyers",
    "approx_rfm_cut_points",
    "customer_lapse_risk",
    "customer_rfm_clusters",
    "order_return_propensity",
    "quarantine_log",
    "warehouse_publish_run",
}
EXACT_QUERIES = [name for name in all_queries() if name not in QUERIES_WITHOUT_SQL]


def submit_sql_comparisons(request, spark, data_dir):
    def check_query(name):
        assert_matches_sql(
            all_queries()[name](spark, str(data_dir)),
            get_standalone_sql(name),
            str(data_dir),
        )

    return submit_checks(request, check_query)


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, data_root):
    return submit_sql_comparisons(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    return submit_sql_comparisons(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return submit_sql_comparisons(request, spark, data_dir)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_tables(request, on_sample_tables, name):
    on_sample_tables[request.node.nodeid].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_tables(request, on_awkward_tables, name):
    on_awkward_tables[request.node.nodeid].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_empty_tables(request, on_empty_tables, name):
    on_empty_tables[request.node.nodeid].result()


@pytest.mark.parametrize(
    "name",
    ["wide_orders", "orders_address_at_order_time", "orders_price_at_order_time"],
)
def test_matches_sql_when_skewed_keys_are_split(spark, awkward_dir, cuts_made, name):
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), get_standalone_sql(name), awkward_dir
    )
    assert max(cuts_made) > 3


def test_every_query_has_description():
    assert all(describe_query(query).endswith(".") for query in all_queries().values())
