"""Column test definitions for every table, grouped by layer.

The product feed is known to be incomplete, so foreign key tests against products only warn.
"""

from tillhouse.quality.column_tests import (
    ColumnTest,
    accepted_range,
    accepted_values,
    not_null,
    relationships,
    unique,
    warn,
)
from tillhouse.vault.models import HUBS
from tillhouse.vocabulary import ORDER_STATUSES, RETURN_REASONS, WAREHOUSE_LOCATIONS


def _unique_key_tests(*columns: str) -> list[ColumnTest]:
    return not_null(*columns) + unique(*columns)


def _positive_value_tests(column: str) -> list[ColumnTest]:
    return not_null(column) + accepted_range(column, 0, inclusive=False)


def _accepted_value_tests(column: str, allowed: tuple) -> list[ColumnTest]:
    return not_null(column) + accepted_values(column, allowed)


def _foreign_key_tests(
    column: str, parent_table: str, parent_column: str | None = None
) -> list[ColumnTest]:
    return not_null(column) + relationships(column, parent_table, parent_column)


_FLAG_VALUES = (0, 1)
_PRODUCT_KEY_TESTS = warn(_foreign_key_tests("product_sk", "dim_product", "product_hk"))

STAGING_TESTS = {
    "stg_products": [
        *_unique_key_tests("product_id"),
        *not_null("product_name", "category"),
        *_positive_value_tests("price"),
        *warn(not_null("brand")),
    ],
    "stg_customers": [
        *_unique_key_tests("customer_id", "email"),
        *not_null("first_name", "last_name"),
    ],
    "stg_orders": [
        *_unique_key_tests("order_id"),
        *_foreign_key_tests("customer_id", "stg_customers"),
        *warn(_foreign_key_tests("product_id", "stg_products")),
        *_accepted_value_tests("status", ORDER_STATUSES),
        *_positive_value_tests("total_amount"),
        *not_null("order_date"),
    ],
    "stg_returns": [
        *_unique_key_tests("return_id"),
        *not_null("order_id", "customer_id", "return_date"),
        *_accepted_value_tests("return_reason", RETURN_REASONS),
        *_positive_value_tests("refund_amount"),
    ],
}

VAULT_TESTS = {
    **{
        hub.name: [
            *_unique_key_tests(hub.hash_key, hub.business_key),
            *not_null("load_date", "record_source"),
        ]
        for hub in HUBS
    },
    "sat_product_details": [
        *_foreign_key_tests("product_hk", "hub_product"),
        *not_null("hash_diff", "load_date"),
        *accepted_range("price", 0, inclusive=False),
    ],
    "sat_customer_details": [
        *_foreign_key_tests("customer_hk", "hub_customer"),
        *not_null("hash_diff", "load_date", "email"),
    ],
    "lnk_order_product": [
        *_unique_key_tests("order_product_hk"),
        *_foreign_key_tests("order_hk", "hub_order"),
        *_foreign_key_tests("product_hk", "hub_product"),
        *not_null("load_date"),
    ],
}

DIMENSION_TESTS = {
    "dim_product": [
        *_unique_key_tests("product_hk", "product_id"),
        *not_null("product_name", "category"),
        *_positive_value_tests("price"),
    ],
    "dim_customer": [
        *_unique_key_tests("customer_hk", "customer_id", "email"),
        *not_null("first_name", "last_name"),
    ],
    "dim_date": [
        *_unique_key_tests("date_key"),
        *not_null("year", "month", "day"),
        *accepted_range("month", 1, 12),
        *accepted_range("day", 1, 31),
        *accepted_values("quarter", (1, 2, 3, 4)),
    ],
}

FACT_TESTS = {
    "fact_orders": [
        *_unique_key_tests("order_id"),
        *not_null("customer_sk"),
        *_PRODUCT_KEY_TESTS,
        *_foreign_key_tests("date_key", "dim_date"),
        *_positive_value_tests("total_amount"),
        *_accepted_value_tests("status", ORDER_STATUSES),
        *_accepted_value_tests("is_returned", _FLAG_VALUES),
    ],
    "fact_returns": [
        *_unique_key_tests("return_id"),
        *not_null("order_id", "customer_sk", "return_date"),
        *_PRODUCT_KEY_TESTS,
        *_accepted_value_tests("return_reason", RETURN_REASONS),
        *_positive_value_tests("refund_amount"),
        *warn(relationships("date_key", "dim_date")),
    ],
    "fact_inventory": [
        *_unique_key_tests("snapshot_id"),
        *not_null("snapshot_date", "stock_level"),
        *_accepted_value_tests("warehouse_location", WAREHOUSE_LOCATIONS),
        *accepted_range("stock_level", 0),
        *_PRODUCT_KEY_TESTS,
        *warn(relationships("date_key", "dim_date")),
        *accepted_values("is_out_of_stock", _FLAG_VALUES),
        *accepted_values("is_low_stock", _FLAG_VALUES),
    ],
}

TESTS_BY_LAYER = {
    "staging": STAGING_TESTS,
    "vault": VAULT_TESTS,
    "marts": {**DIMENSION_TESTS, **FACT_TESTS},
}
