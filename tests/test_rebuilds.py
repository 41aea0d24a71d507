"""Test that single-model rebuilds reuse staged and stored data. All test data is synthetic."""

from datetime import date

from tests.builders import customer, order_row, product, build_staging, values
from tillhouse.marts.facts import ORDER_FACT_COLUMNS
from tillhouse.plans.layers import MODELS, read_table
from tillhouse.plans.transform import TransformRun
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS

TODAY = date(2025, 6, 30)
ROWS = {
    CUSTOMERS: [customer(1, "2025-06-01"), customer(2, "2025-06-01")],
    PRODUCTS: [product(1, "2025-06-01")],
    ORDERS: [
        order_row("a", "2025-06-02"),
        order_row("b", "2025-06-02", customer_id=2),
        order_row("c", "2025-06-02", product_id=9),
    ],
}


def test_runs_on_same_staging_share_working_copies(spark, warehouse):
    staging = build_staging(spark, ROWS)
    first_df, second_df = (
        TransformRun(staging, warehouse, TODAY, run_id).staging.working_copy(ORDERS)
        for run_id in "12"
    )
    assert first_df.inputFiles() == second_df.inputFiles()


def test_wide_orders_is_identical_with_and_without_natural_keys_in_fact(
    spark, warehouse
):
    staging = build_staging(spark, ROWS)
    fact = warehouse.table("marts", "fact_orders")
    dimension = warehouse.table("marts", "dim_customer")

    def rebuild_wide_orders(run_id):
        TransformRun(staging, warehouse, TODAY, run_id).rebuild(["wide_orders"])
        return read_table(staging, warehouse, "wide_orders")

    upstream_models = set(MODELS) - {
        "wide_orders",
        "hub_order",
        "lnk_order_product",
        "customer_snapshot",
    }
    TransformRun(staging, warehouse, TODAY, "inputs").rebuild(upstream_models)
    assert values(fact.read(), "order_id", "customer_id", "product_id") == [
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 1, None),
    ]
    assert read_table(staging, warehouse, "fact_orders").columns == list(
        ORDER_FACT_COLUMNS
    )

    dimension.replace(dimension.read().filter("customer_id = 1"))
    joined_by_id_df = rebuild_wide_orders("by ids")
    assert values(joined_by_id_df, "order_id", "customer_id", "product_id") == [
        ("a", 1, 1),
        ("b", None, 1),
        ("c", 1, None),
    ]
    fact.replace(fact.read().select(*ORDER_FACT_COLUMNS))
    assert values(rebuild_wide_orders("by hashes")) == values(joined_by_id_df)
