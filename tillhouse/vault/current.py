"""Current-state satellites (SCD Type 1), and an audit of the changes a naive hash filter misses."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from tillhouse.functions.hashing import hash_key
from tillhouse.functions.load_times import load_time
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merging import detect_changes, merge, read_with_merge_action
from tillhouse.operators.scratch import materialize
from tillhouse.sources.tables import KeyedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.vault.models import Satellite


def get_current_details_table(warehouse: Warehouse, satellite: Satellite) -> KeyedTable:
    """Return the table that `merge_current_details` maintains for a satellite."""
    return warehouse.keyed_table(
        satellite.layer, f"{satellite.name}_current", [satellite.hub.hash_key]
    )


def merge_current_details(
    warehouse: Warehouse,
    satellite: Satellite,
    staged: DataFrame,
    load_date: date,
    run_id: str,
) -> DataFrame:
    """Merge staged rows into `<satellite>_current` on the hash key, and return that table.

    A stored row is overwritten in full, and only if its `hash_diff` differs. `staged` only needs to contain
    the entities with new documents.
    """
    table = get_current_details_table(warehouse, satellite)
    key = satellite.hub.hash_key
    incoming = staged.filter(isnotnull(satellite.id)).select(
        hash_key(satellite.id).alias(key),
        *satellite.attributes,
        load_time(load_date).alias("load_date"),
        satellite.hash_diff(),
    )
    merge(table, detect_changes(incoming, table, "hash_diff"), run_id)
    return read_with_merge_action(table, run_id)


def audit_change_filter(
    staging: Staging, satellites: Mapping[str, Satellite], stored_through: date
) -> DataFrame:
    """Report whether each entity changed since a load, and whether `hash NOT IN (stored hashes)` detects it.

    That filter misses a change when the new hash is stored under another key. Under SQL null semantics, it also
    misses every change if any stored hash is null. `hash_unseen` is its three-valued result, computed
    without the broadcast of all stored hashes that a literal NOT IN would need.
    """
    hashes = union_all(
        staging.versions(satellite.feed).select(
            lit(entity).alias("entity"),
            col(satellite.id).alias("entity_id"),
            satellite.hash_diff(),
            "ingested_at",
        )
        for entity, satellite in satellites.items()
    )
    within_cutoff = col("ingested_at") <= load_time(stored_through)
    entities = materialize(
        hashes.filter("entity_id IS NOT NULL")
        .groupBy("entity", "entity_id")
        .agg(
            max_by("hash_diff", "ingested_at").alias("hash_diff"),
            max_by("hash_diff", when(within_cutoff, col("ingested_at"))).alias(
                "stored_hash"
            ),
            bool_or(within_cutoff).alias("is_stored"),
        )
    )

    stored = entities.filter("is_stored")
    stored_hashes = stored.selectExpr(
        "entity", "stored_hash AS hash_diff", "true AS is_seen"
    ).distinct()
    satellite_null_flags = stored.groupBy("entity").agg(
        bool_or(isnull("stored_hash")).alias("any_null_stored")
    )
    joined = lookup_join(
        lookup_join(entities, stored_hashes, ["entity", "hash_diff"]),
        broadcast(satellite_null_flags),
        ["entity"],
    )

    hash_unseen = (
        when(isnull("any_null_stored"), True)
        .when(col("is_seen"), False)
        .when(isnotnull("hash_diff") & ~col("any_null_stored"), True)
    )
    is_changed = expr("NOT (is_stored AND hash_diff <=> stored_hash)")
    return joined.select(
        "entity",
        "entity_id",
        "hash_diff",
        is_changed.alias("is_changed"),
        hash_unseen.alias("hash_unseen"),
        (is_changed & ~hash_unseen.eqNullSafe(True)).alias("is_lost"),
    )
