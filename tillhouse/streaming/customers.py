"""Customer history at microsecond precision, including intraday changes that a daily snapshot misses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import Lead, Lag, RunningSum, with_running_measures
from tillhouse.operators.scratch import materialize
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.tables import Table
from tillhouse.staging.models import versions
from tillhouse.streaming.job import LAYER, StreamJob
from tillhouse.streaming.state import get_version_changes
from tillhouse.vault.models import CUSTOMER_SNAPSHOT

_VERSION_KEYS_AND_ORDER = (["customer_id"], ["valid_from"])


class CustomerHistory(StreamJob):
    """Adds a new version whenever a customer's email, shipping address or phone changes.

    As in the vault, the table is append-only; version numbers and end times are derived on read.
    Batches must arrive in `ingested_at` order; rows no newer than the customer's latest are ignored.
    """

    name = "customer_history"
    feeds = (CUSTOMERS,)
    keys = ("customer_id", "version_no")
    tracked = CUSTOMER_SNAPSHOT.tracked

    @property
    def table(self) -> Table:
        return self.warehouse.table(LAYER, self.name)

    def changes(self, customers: DataFrame) -> DataFrame:
        """Return the batch's rows, plus one per previously seen customer with the prior version in `before`."""
        incoming = versions(customers, CUSTOMERS.only(self.tracked)).withColumnRenamed(
            "ingested_at", "valid_from"
        )
        prior_versions = (
            get_version_changes(customers, CUSTOMERS, *self.tracked)
            .filter("before IS NOT NULL")
            .drop("after")
        )
        return union_all([incoming, prior_versions]).filter("customer_id IS NOT NULL")

    def store(self, run_id: str, changes: DataFrame) -> None:
        incoming = changes.filter("before IS NULL").drop("before").distinct()
        prior_versions = changes.filter("before IS NOT NULL").select(
            "customer_id", "before"
        )
        newer_versions = lookup_join(incoming, prior_versions, ["customer_id"]).filter(
            "before IS NULL OR valid_from > before.ingested_at"
        )
        contact = struct(*self.tracked)
        with_previous = with_running_measures(
            materialize(newer_versions), *_VERSION_KEYS_AND_ORDER, previous=Lag(contact)
        )
        previous_contact = coalesce("previous", col("before").dropFields("ingested_at"))
        changed_versions = with_previous.filter(~contact.eqNullSafe(previous_contact))
        self.table.compact()
        self.table.append(
            changed_versions.select("customer_id", *self.tracked, "valid_from"), run_id
        )

    def read(self) -> DataFrame:
        stored_versions = self.table.read().withColumn("step", lit(1))
        history = with_running_measures(
            stored_versions,
            *_VERSION_KEYS_AND_ORDER,
            version_no=RunningSum("step"),
            valid_to=Lead("valid_from")
        )
        return history.select(*self.keys, *self.tracked, "valid_from", "valid_to")
