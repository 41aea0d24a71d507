"""The transform job's tables by layer, and helpers to read them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.star import MART_TABLES, ORDER_FACT_IDS
from tillhouse.quality.checkpoints import read_quarantine
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import STAGING_VIEWS, Staging
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import CUSTOMER_SNAPSHOT, HISTORY_MODELS, VAULT_MODELS

TABLES_BY_LAYER = {
    "staging": (*STAGING_VIEWS, "quarantine_log"),
    "vault": tuple(model.name for model in VAULT_MODELS),
    "marts": (CUSTOMER_SNAPSHOT.name, *MART_TABLES),
}
LAYERS = tuple(TABLES_BY_LAYER)
MODELS = (*TABLES_BY_LAYER["vault"], *TABLES_BY_LAYER["marts"])

_HISTORY_BY_NAME = {model.name: model for model in HISTORY_MODELS}


def read_table(staging: Staging, warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table or view from any of the three layers, as exposed to consumers."""
    if name in STAGING_VIEWS:
        return staging.view(name)
    if name in _HISTORY_BY_NAME:
        return Vault(warehouse).read(_HISTORY_BY_NAME[name])
    if name == "fact_orders":
        return warehouse.table("marts", name).read().drop(*ORDER_FACT_IDS)
    return (
        read_quarantine(warehouse)
        if name == "quarantine_log"
        else warehouse.table("marts", name).read()
    )


def written_table(staging: Staging, warehouse: Warehouse, name: str) -> DataFrame:
    """Like `read_table`, but use a view's materialized working copy, for checks that scan a table repeatedly."""
    if name in STAGING_VIEWS:
        return staging.working_copy(STAGING_VIEWS[name])
    return read_table(staging, warehouse, name)


def get_stored_table_reader(
    spark: SparkSession, location: str
) -> Callable[[str], DataFrame] | None:
    """Return a read-only `read_table` bound to the warehouse at `location`, or None if it holds only raw tables."""
    warehouse = Warehouse(spark, location)
    if not warehouse.exists():
        return None
    return partial(
        read_table, Staging.over_warehouse(warehouse, store=False), warehouse
    )
