"""Test that full-history loads and their quality checks minimise shuffles. All test data is synthetic."""

import pytest

from tests.builders import (
    customer,
    create_df,
    order_row,
    product,
    build_staging,
    values,
)
from tests.plans import get_plan_text, plans_written, count_shuffles_by
from tillhouse.operators import joins
from tillhouse.operators.slicing import repartition_unless_skewed
from tillhouse.quality.rules import evaluate_suite, unique
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import HISTORY_MODELS, LINK_ORDER_PRODUCT


def test_preparsed_initial_load_shuffles_each_table_once_and_matches_baseline(
    spark, tmp_path
):
    rows = {
        CUSTOMERS: [
            customer(1, "2025-01-01"),
            customer(1, "2025-01-02", phone="0"),
            customer(None, "2025-01-02"),
        ],
        PRODUCTS: [product(1, "2025-01-01"), product(2, "2025-01-05")],
        ORDERS: [
            *(
                order_row(f"for {key}", "2025-01-02", product_id=key)
                for key in (1, 2, 3, None)
            ),
            *(
                order_row("corrected", f"2025-01-0{day}", product_id=key)
                for day, key in ((2, 2), (3, 1))
            ),
            order_row("after its late product", "2025-01-07", product_id=2),
        ],
    }
    baseline_vault, bulk_vault = (
        Vault(Warehouse(spark, str(tmp_path / name))) for name in ("plain", "bulk")
    )
    baseline_vault.load(build_staging(spark, rows), "first")
    with plans_written() as plans:
        bulk_vault.load(build_staging(spark, rows).parsed_once(), "first")
    for model in HISTORY_MODELS:
        assert plans[model.name].count("Exchange hashpartitioning") == 1
        assert values(bulk_vault.read(model)) == values(baseline_vault.read(model))
    pending_df = bulk_vault.table(LINK_ORDER_PRODUCT).last_rejected(
        LINK_ORDER_PRODUCT.waiting_schema
    )
    assert values(pending_df, "version.order_id") == [("for 3",)]


def test_skips_repartition_on_skewed_key(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS hot")
    assert (
        count_shuffles_by("id", get_plan_text(repartition_unless_skewed(df, "id"))) == 1
    )
    assert repartition_unless_skewed(df, "hot") is df


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_hash_based_uniqueness_check_is_exact(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = create_df(
        spark,
        [(text,) for text in [*map(str, range(300)), "7", "7", "", "", None, None]],
        "text string",
    )
    assert values(
        evaluate_suite(df, [unique("text")], is_written=True), "success", "unexpected"
    ) == [(False, 5)]
