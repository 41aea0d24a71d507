"""The merge job: incrementally maintain current-state tables (no history), writing only changed rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.marts.incremental import merge_order_fact
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.scratch import scratch_scope
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, RETURNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.vault.current import merge_current_details
from tillhouse.vault.models import SATELLITES

_FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, RETURNS)
_PROGRESS_SCHEMA = "through date, landings map<string, int>"


def run_merges(
    staging: Staging,
    warehouse: Warehouse,
    run_date: date,
    run_id: str,
    *,
    since: date | None = None,
) -> DataFrame:
    """Merge customers, products and the order fact as of the `run_date` load; return counts per table and action.

    A completed merge records its last load date and landing numbers as a watermark. The next one looks back to the
    oldest row landed since then, however late it arrived. Raw tables outside a warehouse have no landing numbers, so
    all their documents are compared, unless `since` asserts that everything through that date's load is merged.
    """
    started_table, finished_table = (
        warehouse.table("marts", name) for name in ("merge_begun", "merge_finished")
    )
    last_load, landings = (
        finished_table.read().first() if finished_table.exists() else (None, {})
    )
    through = max(run_date, last_load or run_date)
    increments = {
        feed.table: staging.landed_after(feed, landings.get(feed.table))
        for feed in _FEEDS
    }
    if None not in increments.values():
        since = last_load and min(
            increment.complete_through(last_load) for increment in increments.values()
        )
        landings |= {
            table: increment.landing
            for table, increment in increments.items()
            if increment.landing
        }
    # Record the watermark before merging, so a restart cannot advance it past landings that completed tables missed.
    started_table.replace(
        create_literal_df(
            staging.spark,
            [{"through": str(through), "landings": landings}],
            _PROGRESS_SCHEMA,
        ),
        run_id,
    )

    staging_as_of = staging.between_loads(through=through)
    results = {}
    with scratch_scope(staging.spark):
        for satellite in SATELLITES:
            updates_df = staging_as_of.between_loads(after=since).latest(satellite.feed)
            results[f"{satellite.name}_current"] = merge_current_details(
                warehouse, satellite, updates_df, through, run_id
            )
        results["fact_orders_merged"] = merge_order_fact(
            warehouse, staging_as_of, run_id, since=since
        )
    finished_table.replace(started_table.written_by(run_id), run_id)
    actions_df = union_all(
        df.select(lit(name).alias("table_name"), "merge_action")
        for name, df in results.items()
    )
    return actions_df.groupBy("table_name", "merge_action").agg(
        count("*").alias("row_count")
    )
