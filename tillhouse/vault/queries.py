"""History queries over a warehouse or a folder of raw tables.

The table queries load a temporary warehouse as production would: an initial load through the previous
close creates the table, and an incremental load adds the records that have arrived since.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.scratch import materialize
from tillhouse.periods import PREVIOUS_CLOSE, REPORT_DATE
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.vault.current import audit_change_filter, merge_current_details
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import (
    CUSTOMER_SNAPSHOT,
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER_PRODUCT,
    SAT_CUSTOMER,
    SAT_PRODUCT,
    HistoryModel,
    Satellite,
)
from tillhouse.vault.point_in_time import (
    get_contact_at_order_time,
    get_price_at_order_time,
)


def _load_and_read_model(
    spark: SparkSession, data_dir: str, model: HistoryModel, *deps: HistoryModel
) -> DataFrame:
    staging = Staging.open(spark, data_dir)
    vault = Vault(Warehouse.temporary(spark), on_time=True)
    vault.load(staging, "first load", through=PREVIOUS_CLOSE, models=[*deps, model])
    vault.load(staging, "later loads", models=[*deps, model])
    return vault.read(model)


def _merged(
    spark: SparkSession,
    data_dir: str,
    satellite: Satellite,
    first_load: date,
    second_load: date,
) -> DataFrame:
    staging = Staging.open(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    initial_df = staging.between_loads(through=first_load).latest(satellite.feed)
    incremental_df = staging.between_loads(after=first_load).latest(satellite.feed)
    merge_current_details(warehouse, satellite, initial_df, first_load, "first load")
    return merge_current_details(
        warehouse, satellite, incremental_df, second_load, "second load"
    )


def hub_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID with its hash key and the load in which it first appeared."""
    return _load_and_read_model(spark, data_dir, HUB_CUSTOMER)


def hub_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product ID with its hash key and the load in which it first appeared."""
    return _load_and_read_model(spark, data_dir, HUB_PRODUCT)


def hub_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order ID with its hash key and the load in which it first appeared."""
    return _load_and_read_model(spark, data_dir, HUB_ORDER)


def lnk_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order-product pairs from all loads, limited to products in the product hub."""
    return _load_and_read_model(spark, data_dir, LINK_ORDER_PRODUCT, HUB_PRODUCT)


def sat_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer details, with one version per change to the contact fields."""
    return _load_and_read_model(spark, data_dir, SAT_CUSTOMER)


def sat_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product details, with one version per change to name, price or stock."""
    return _load_and_read_model(spark, data_dir, SAT_PRODUCT)


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 customer history, with one version per change to email, street address or phone."""
    return _load_and_read_model(spark, data_dir, CUSTOMER_SNAPSHOT)


def sat_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load: date = PREVIOUS_CLOSE,
    second_load: date = REPORT_DATE
) -> DataFrame:
    """Return the current row per customer after two upserts, with the action taken by the second."""
    return _merged(spark, data_dir, SAT_CUSTOMER, first_load, second_load)


def sat_product_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load: date = PREVIOUS_CLOSE,
    second_load: date = REPORT_DATE
) -> DataFrame:
    """Return the current row per product after two upserts, with the action taken by the second."""
    return _merged(spark, data_dir, SAT_PRODUCT, first_load, second_load)


def sat_change_filter_audit(
    spark: SparkSession, data_dir: str, *, stored_through: date = PREVIOUS_CLOSE
) -> DataFrame:
    """Report the customer and product changes that are missed if hashes are not compared per key."""
    satellites = {"customer": SAT_CUSTOMER, "product": SAT_PRODUCT}
    return audit_change_filter(
        Staging.open(spark, data_dir), satellites, stored_through
    )


def orders_address_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's contact details as of order time."""
    staging = Staging.open(spark, data_dir)
    snapshot_df = CUSTOMER_SNAPSHOT.as_read(
        CUSTOMER_SNAPSHOT.new_rows(staging.versions(CUSTOMERS))
    )
    return get_contact_at_order_time(staging.latest(ORDERS), snapshot_df)


def orders_price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the product's price and stock as of order time, plus its current price."""
    staging = Staging.open(spark, data_dir)
    satellite_df = materialize(SAT_PRODUCT.new_rows(staging.versions(PRODUCTS)))
    return get_price_at_order_time(staging.latest(ORDERS), satellite_df)
