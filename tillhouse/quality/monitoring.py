"""Warehouse-level monitoring: feed delivery volumes and reconciliation between layers."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.load_times import first_load_day
from tillhouse.operators.frames import union_all
from tillhouse.operators.slicing import repartition_unless_skewed
from tillhouse.quality.column_tests import ReadTable
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.vault.models import CUSTOMER_SNAPSHOT, SAT_CUSTOMER, SAT_PRODUCT


class ReconciliationSpec(NamedTuple):
    """A target table that should have one row per non-null `key` of a staging table, with matching `columns`.

    For targets that track history, only rows matching the `current` predicate are compared.
    """

    source: str
    target: str
    key: str
    columns: Sequence[str] = ()
    target_key: str | None = None
    current: str = "true"


# Stock counts are staged like the other feeds, but have no view.
STAGED_COUNTS = "stock_counts"

RECONCILIATION_SPECS = (
    ReconciliationSpec(
        "stg_customers", "hub_customer", "customer_id", target_key="customer_bk"
    ),
    ReconciliationSpec(
        "stg_products", "hub_product", "product_id", target_key="product_bk"
    ),
    ReconciliationSpec("stg_orders", "hub_order", "order_id", target_key="order_bk"),
    ReconciliationSpec(
        "stg_customers",
        "customer_snapshot",
        "customer_id",
        CUSTOMER_SNAPSHOT.tracked,
        current="valid_to IS NULL",
    ),
    ReconciliationSpec(
        "stg_customers", "dim_customer", "customer_id", SAT_CUSTOMER.attributes
    ),
    ReconciliationSpec(
        "stg_products", "dim_product", "product_id", SAT_PRODUCT.attributes
    ),
    ReconciliationSpec(
        "stg_orders",
        "fact_orders",
        "order_id",
        ("order_date", "status", "total_amount"),
    ),
    ReconciliationSpec(
        "stg_returns",
        "fact_returns",
        "return_id",
        ("order_id", "return_date", "return_reason", "refund_amount"),
    ),
    ReconciliationSpec(
        STAGED_COUNTS,
        "fact_inventory",
        "snapshot_id",
        ("snapshot_date", "warehouse_location", "stock_level"),
    ),
    ReconciliationSpec(
        "stg_orders",
        "wide_orders",
        "order_id",
        ("order_date", "status", "total_amount"),
    ),
)


def check_delivery_volumes(
    read_raw: Callable[[Feed], DataFrame], as_of: date, baseline_days: int = 28
) -> DataFrame:
    """Return the row count and volume status per feed and load, from the feed's first load through `as_of`.

    A load is 'missing' if it has no rows, and 'low' or 'high' if it is below half or above twice the mean of the
    previous `baseline_days` loads. Only ingestion times are read, and the windows run over daily counts.
    """
    deliveries = union_all(
        read_raw(feed).select(
            lit(feed.table).alias("table_name"),
            first_load_day(col("ingested_at")).alias("day"),
        )
        for feed in FEEDS
    )
    next_delivery = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    daily_volumes = (
        deliveries.filter(col("day") <= as_of)
        .groupBy("table_name", "day")
        .count()
        .withColumn("quiet_through", coalesce(date_sub(next_delivery, 1), lit(as_of)))
        .withColumn("load_day", explode(sequence("day", "quiet_through")))
        .selectExpr(
            "table_name", "load_day", "if(load_day = day, count, 0) AS delivered_rows"
        )
    )
    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_day")
        .rowsBetween(-baseline_days, -1)
    )
    delivered = col("delivered_rows")
    baseline = col("usual_rows")
    volume_status = first_matching_label(
        ("missing", "low", "high", "normal"),
        [delivered == 0, 2 * delivered < baseline, delivered > 2 * baseline],
    )
    return daily_volumes.withColumn(
        "usual_rows", avg(delivered).over(baseline_window)
    ).withColumn("verdict", volume_status)


def reconcile(
    read_table: ReadTable, specs: Sequence[ReconciliationSpec] = RECONCILIATION_SPECS
) -> DataFrame:
    """For each spec, count the staged keys that are missing or mismatched in the target, and its surplus rows.

    Dimension mismatches are expected when the only changed attribute is one that the satellite does not track.
    `read_table` should return materialized tables, since their keys are sampled first.
    """
    specs_by_source: dict[tuple[str, str], list[ReconciliationSpec]] = {}
    for spec in specs:
        specs_by_source.setdefault((spec.source, spec.key), []).append(spec)
    return union_all(
        _reconcile_source(read_table, source_specs)
        for source_specs in specs_by_source.values()
    )


def _reconcile_source(
    read_table: ReadTable, specs: Sequence[ReconciliationSpec]
) -> DataFrame:
    """Reconcile all specs that share a source and key. Each source and target row is shuffled once."""
    source, key = specs[0].source, specs[0].key

    def tag_side(
        side_id: int, df: DataFrame, key_column: str, columns: Iterable[str]
    ) -> DataFrame:
        return df.select(
            lit(side_id).alias("_side"), col(key_column).alias("_key"), *columns
        )

    compared_columns = dict.fromkeys(
        column for spec in specs for column in spec.columns
    )
    sides = [
        tag_side(0, read_table(source), key, compared_columns).filter(
            "_key IS NOT NULL"
        )
    ]
    per_key_aggs = [expr("count_if(_side = 0) AS staged")]
    report_exprs = []
    for side_id, spec in enumerate(specs, start=1):
        target = read_table(spec.target).filter(spec.current)
        sides.append(tag_side(side_id, target, spec.target_key or key, spec.columns))
        values = when(col("_side").isin(0, side_id), struct(*spec.columns))
        has_mismatch = F.min(values) != F.max(values) if spec.columns else lit(False)
        per_key_aggs += [
            expr(f"count_if(_side = {side_id}) AS stored_{side_id}"),
            has_mismatch.alias(f"differs_{side_id}"),
        ]
        report_exprs.append(f"""struct(
                '{source}' AS source_table,
                '{spec.target}' AS target_table,
                count_if(staged > 0) AS staged_keys,
                count_if(staged > 0 AND stored_{side_id} = 0) AS missing_keys,
                count_if(staged > 0 AND differs_{side_id}) AS differing_keys,
                zeroifnull(sum(greatest(stored_{side_id} - staged, 0))) AS surplus_rows
            )""")
    key_stats = (
        repartition_unless_skewed(union_all(sides), "_key")
        .groupBy("_key")
        .agg(*per_key_aggs)
    )
    return key_stats.selectExpr(f"array({', '.join(report_exprs)}) AS reports").select(
        inline("reports")
    )
