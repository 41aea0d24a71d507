"""History table models, which define the rows each load appends.

Each model turns typed document versions into the rows to append, given the `stored` rows (None before
the first load) and the next load time. The versions may span any number of daily loads:
loading days together gives the same rows as loading them one by one. Stored rows are immutable; a
version's end time is derived on read from the start of the next version.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, lit

from tillhouse.functions.hashing import hash_diff, hash_key
from tillhouse.operators.history import (
    filter_changed_versions,
    get_daily_versions,
    with_version_end,
    with_load_date,
)
from tillhouse.operators.joins import lookup_join, broadcast_lookup_join, filter_by_keys
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.scratch import materialize
from tillhouse.operators.slicing import repartition_unless_skewed
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillhouse.vocabulary import MASTER_DATA_SOURCE, ORDER_SOURCE

Stored = DataFrame | None


@dataclass(frozen=True)
class HistoryModel:
    """An insert-only table that is loaded from one feed."""

    name: str
    feed: Feed

    layer: ClassVar[str] = "vault"
    start: ClassVar[str] = "load_date"

    @property
    def id(self) -> str:
        return self.feed.key.name

    @property
    def fields(self) -> tuple[str, ...] | None:
        """The feed fields needed to load the table, or None for all fields."""
        return None

    @property
    def versioned_by(self) -> str | None:
        """The key column that groups an entity's versions, or None if the table is not versioned."""
        return None

    def as_read(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows with any columns that are derived on read."""
        return stored


def _filter_new_rows(incoming: DataFrame, stored: Stored, key: str) -> DataFrame:
    if stored is None:
        return incoming
    incoming = materialize(incoming, dense=True)
    return incoming.join(
        filter_by_keys(stored.select(key), incoming, key), key, "left_anti"
    ).select(*incoming.columns)


@dataclass(frozen=True)
class Hub(HistoryModel):
    """An entity's distinct business keys, each with the load date on which it was first seen."""

    hash_key: str
    business_key: str
    record_source: str

    @property
    def fields(self) -> tuple[str, ...]:
        return ()

    def register(self, ids: DataFrame) -> DataFrame:
        """Build hub rows from distinct ids that already have a `load_date`."""
        return ids.select(
            hash_key(self.id).alias(self.hash_key),
            col(self.id).alias(self.business_key),
            "load_date",
            lit(self.record_source).alias("record_source"),
        )

    def new_rows(
        self,
        versions: DataFrame,
        stored: Stored = None,
        next_load: datetime | None = None,
    ) -> DataFrame:
        versions_with_id = versions.filter(isnotnull(self.id))
        first_seen = versions_with_id.groupBy(self.id).agg(
            F.min("ingested_at").alias("ingested_at")
        )
        return _filter_new_rows(
            self.register(with_load_date(first_seen, next_load)),
            stored,
            self.business_key,
        )


@dataclass(frozen=True)
class Satellite(HistoryModel):
    """An entity's attributes, with a new version whenever the hash of the `tracked` attributes changes."""

    hub: Hub
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    null_as_empty: bool

    @property
    def versioned_by(self) -> str:
        return self.hub.hash_key

    def hash_diff(self) -> Column:
        return hash_diff(self.tracked, null_as_empty=self.null_as_empty).alias(
            "hash_diff"
        )

    def new_rows(
        self,
        versions: DataFrame,
        stored: Stored = None,
        next_load: datetime | None = None,
    ) -> DataFrame:
        changes = self._changes(versions, stored, next_load)
        return changes.drop(self.id).withColumn(
            "record_source", lit(self.hub.record_source)
        )

    def as_read(self, stored: DataFrame) -> DataFrame:
        end_dated = with_version_end(stored, self.hub.hash_key, self.start, "end_date")
        return end_dated.select(
            self.hub.hash_key,
            *self.attributes,
            self.start,
            "end_date",
            "record_source",
            "hash_diff",
        )

    def open_versions(self, versions: DataFrame) -> DataFrame:
        """Compute each entity's id and current version from all its documents, without storing the history."""
        return get_latest_per_key(
            self._changes(versions, None, None), [self.id], [self.start]
        )

    def _changes(
        self, versions: DataFrame, stored: Stored, next_load: datetime | None
    ) -> DataFrame:
        hashed = get_daily_versions(versions, self.id, next_load).select(
            hash_key(self.id).alias(self.hub.hash_key),
            self.id,
            *self.attributes,
            self.start,
            self.hash_diff(),
        )
        # Stored rows have only the hash key. If there are none, use the id, as the input may be partitioned by it.
        key = self.id if stored is None else self.hub.hash_key
        return filter_changed_versions(hashed, stored, key, self.start, ["hash_diff"])


@dataclass(frozen=True)
class Snapshot(HistoryModel):
    """SCD Type 2 history of full staged rows, with a new version whenever a `tracked` column changes."""

    tracked: tuple[str, ...]

    layer: ClassVar[str] = "marts"
    start: ClassVar[str] = "valid_from"

    @property
    def versioned_by(self) -> str:
        return self.id

    def new_rows(
        self,
        versions: DataFrame,
        stored: Stored = None,
        next_load: datetime | None = None,
    ) -> DataFrame:
        daily_versions = get_daily_versions(
            versions, self.id, next_load
        ).withColumnRenamed("load_date", self.start)
        return filter_changed_versions(
            daily_versions, stored, self.id, self.start, self.tracked
        ).select(
            *versions.columns,
            hash_diff([self.id, self.start], null_as_empty=False, separator="|").alias(
                "scd_id"
            ),
            col(self.start).alias("updated_at"),
            self.start,
        )

    def as_read(self, stored: DataFrame) -> DataFrame:
        return with_version_end(stored, self.id, self.start, "valid_to")


@dataclass(frozen=True)
class Link(HistoryModel):
    """Relationships between an entity (`child`) and the existing entity (`parent`) that its document references.

    A link row is added by the first load in which the child references the parent and the parent is in its
    hub. It is deferred for a late-arriving parent, and never added if the child is corrected in the meantime.
    """

    hash_key: str
    child: Hub
    parent: Hub

    @property
    def fields(self) -> tuple[str, ...]:
        return (self.parent.id,)

    @property
    def schema(self) -> str:
        hash_columns_ddl = ", ".join(
            f"{name} string"
            for name in (self.hash_key, self.child.hash_key, self.parent.hash_key)
        )
        return f"{hash_columns_ddl}, load_date timestamp_ntz, record_source string"

    @property
    def waiting_schema(self) -> str:
        id_columns_ddl = ", ".join(
            f"{key.name} {key.sql_type}"
            for key in (self.feed.key, self.parent.feed.key)
        )
        return f"version struct<{id_columns_ddl}, ingested_at timestamp_ntz>"

    def new_rows(
        self,
        versions: DataFrame,
        parent_hub: DataFrame,
        stored: Stored = None,
        next_load: datetime | None = None,
        *,
        in_bulk: bool = False,
    ) -> DataFrame:
        """Return the new link rows, plus the current versions whose parent is still missing, flagged `rejected`.

        Use `in_bulk` for large inputs already on disk: it rereads them to avoid two of the three shuffles.
        """
        parent_keys = parent_hub.selectExpr(
            f"{self.parent.business_key} AS {self.parent.id}", "load_date AS known_from"
        )
        if in_bulk:
            child_versions = self._named_in_bulk(versions, parent_keys, next_load)
        else:
            child_versions = lookup_join(
                get_daily_versions(versions, self.id, next_load),
                parent_keys,
                [self.parent.id],
            )
        is_matched = expr(
            "known_from IS NOT NULL AND (until IS NULL OR known_from < until)"
        )
        is_deferred = expr("known_from IS NULL AND until IS NULL") & isnotnull(
            self.parent.id
        )
        link_rows = (
            with_version_end(child_versions, self.id, "load_date", "until")
            .filter(is_matched | is_deferred)
            .groupBy(self.id, self.parent.id, isnull("known_from").alias("rejected"))
            .agg(
                F.min(greatest("load_date", "known_from")).alias("load_date"),
                F.max("ingested_at").alias("sent"),
            )
            .select(
                hash_key(self.id, self.parent.id).alias(self.hash_key),
                hash_key(self.id).alias(self.child.hash_key),
                hash_key(self.parent.id).alias(self.parent.hash_key),
                "load_date",
                lit(self.child.record_source).alias("record_source"),
                "rejected",
                expr(
                    f"if(rejected, struct({self.id}, {self.parent.id}, sent AS ingested_at), NULL) AS version"
                ),
            )
        )
        return _filter_new_rows(link_rows, stored, self.hash_key)

    def _named_in_bulk(
        self, versions: DataFrame, parent_keys: DataFrame, next_load: datetime | None
    ) -> DataFrame:
        """Return the daily versions with `known_from`, looking up only late-arriving or missing parents.

        Every other parent existed by the time it was first referenced, so the child's own load date is equivalent.
        """
        parent_id = self.parent.id
        first_references = (
            with_load_date(versions, next_load)
            .groupBy(parent_id)
            .agg(
                expr(
                    "if(count(load_date) = count(*), min(load_date), NULL) AS named_from"
                )
            )
        )
        late_parents = first_references.join(parent_keys, parent_id, "left").filter(
            "(known_from <= named_from) IS NOT TRUE"
        )
        late_parents = materialize(
            late_parents.selectExpr(parent_id, "known_from", "true AS is_late")
        )
        child_versions = broadcast_lookup_join(
            get_daily_versions(
                repartition_unless_skewed(versions, self.id), self.id, next_load
            ),
            late_parents,
            [parent_id],
        )
        return child_versions.withColumn(
            "known_from",
            expr(f"if(is_late OR {parent_id} IS NULL, known_from, load_date)"),
        )


HUB_CUSTOMER = Hub(
    "hub_customer", CUSTOMERS, "customer_hk", "customer_bk", MASTER_DATA_SOURCE
)
HUB_PRODUCT = Hub(
    "hub_product", PRODUCTS, "product_hk", "product_bk", MASTER_DATA_SOURCE
)
HUB_ORDER = Hub("hub_order", ORDERS, "order_hk", "order_bk", ORDER_SOURCE)

LINK_ORDER_PRODUCT = Link(
    "lnk_order_product", ORDERS, "order_product_hk", child=HUB_ORDER, parent=HUB_PRODUCT
)

SAT_CUSTOMER = Satellite(
    "sat_customer_details",
    CUSTOMERS,
    HUB_CUSTOMER,
    attributes=(
        "first_name",
        "last_name",
        "email",
        "phone",
        "shipping_address",
        "city",
        "state",
        "country",
    ),
    tracked=("email", "phone", "shipping_address", "city", "state"),
    null_as_empty=True,
)
SAT_PRODUCT = Satellite(
    "sat_product_details",
    PRODUCTS,
    HUB_PRODUCT,
    attributes=(
        "product_name",
        "brand",
        "category",
        "price",
        "stock_quantity",
        "rating",
    ),
    tracked=("product_name", "price", "stock_quantity"),
    null_as_empty=False,
)

CUSTOMER_SNAPSHOT = Snapshot(
    "customer_snapshot", CUSTOMERS, tracked=("email", "shipping_address", "phone")
)

HUBS = (HUB_CUSTOMER, HUB_PRODUCT, HUB_ORDER)
SATELLITES = (SAT_CUSTOMER, SAT_PRODUCT)
VAULT_MODELS = (*HUBS, LINK_ORDER_PRODUCT, *SATELLITES)
HISTORY_MODELS = (*VAULT_MODELS, CUSTOMER_SNAPSHOT)
