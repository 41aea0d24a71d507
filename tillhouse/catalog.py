"""Registry of predefined queries, streaming jobs and warehouse tables, keyed by name."""

import inspect
import re
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.incremental import get_merged_order_fact_table
from tillhouse.plans.layers import TABLES_BY_LAYER, read_table
from tillhouse.quality.triage import get_accepted_orders_table
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.warehouse import Warehouse, publish_view
from tillhouse.staging.layer import Staging
from tillhouse.stores.layouts import LAYOUTS
from tillhouse.stores.loading import skipped_lines, get_target_table
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.job import LAYER as LIVE
from tillhouse.streaming.orders import (
    DailyRevenue,
    OrderHub,
    OrderLanding,
    OrderStaging,
)
from tillhouse.streaming.returns import ReturnedOrders
from tillhouse.streaming.stock import WarehouseStock
from tillhouse.vault.current import get_current_details_table
from tillhouse.vault.models import SATELLITES

# A query takes a session and a warehouse or folder of raw tables. Any further parameters are dates with defaults.
Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS = {
    job.name: job
    for job in (
        OrderLanding,
        OrderStaging,
        OrderHub,
        DailyRevenue,
        ReturnedOrders,
        CustomerHistory,
        WarehouseStock,
    )
}

_QUERY_PACKAGES = (
    "plans",
    "staging",
    "vault",
    "marts",
    "reports",
    "quality",
    "stores",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_table_readers(
    staging: Staging, warehouse: Warehouse
) -> dict[tuple[str, str], Callable[[], DataFrame]]:
    """Return a reader function for each supported warehouse table, keyed by layer and name."""
    readers = {}
    for feed in FEEDS:
        readers["raw", feed.table] = warehouse.raw_table(feed).read
        readers["rejected", feed.table] = partial(
            warehouse.raw_table(feed).side, rejected=True
        )
    for layout in LAYOUTS:
        readers["raw", layout.table] = get_target_table(warehouse, layout).read
        readers["rejected", layout.table] = partial(skipped_lines, warehouse, layout)
    for layer, names in TABLES_BY_LAYER.items():
        for name in names:
            readers[layer, name] = partial(read_table, staging, warehouse, name)
    for name in (
        "validation_results",
        "validation_history",
        "column_test_results",
        "orders_quarantined",
    ):
        readers["staging", name] = warehouse.table("staging", name).read
    readers["staging", "orders_accepted"] = get_accepted_orders_table(warehouse).read
    for satellite in SATELLITES:
        readers["vault", f"{satellite.name}_current"] = get_current_details_table(
            warehouse, satellite
        ).read
    readers["marts", "fact_orders_merged"] = get_merged_order_fact_table(warehouse).read
    for name, job in STREAM_JOBS.items():
        readers[LIVE, name] = job(warehouse).read
    return readers


def run_statement(staging: Staging, warehouse: Warehouse, statement: str) -> DataFrame:
    """Run SQL against warehouse tables named `<layer>_<name>`. Only referenced tables are registered as views."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    for (layer, name), reader in get_table_readers(staging, warehouse).items():
        if f"{layer}_{name}" in tokens:
            publish_view(layer, name, reader())
    return warehouse.spark.sql(statement)
