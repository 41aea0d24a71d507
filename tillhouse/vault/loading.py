"""Load and read the history tables of a warehouse."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, lit

from tillhouse.functions.load_times import next_load_time
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import union_all
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.slicing import repartition_unless_skewed
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import LandingWatermark, Staging
from tillhouse.vault.models import (
    HISTORY_MODELS,
    HistoryModel,
    Hub,
    Link,
    Satellite,
    Snapshot,
)

log = logging.getLogger(__name__)

# Tables within a stage are independent of each other; each stage references keys loaded by earlier stages.
_LOAD_STAGES = (Hub, Link | Satellite, Snapshot)


def _get_high_water_marks(
    stored: DataFrame, model: HistoryModel
) -> tuple[datetime | None, int | None]:
    """Return the latest load time and landing number that added rows to a table."""
    return stored.agg(F.max(model.start), F.max("landing")).first()


class Vault:
    """The hubs, link, satellites and customer snapshot of a warehouse.

    Each table's high-water marks (last load and landing) come from its own rows, so there is no separate metadata
    to keep in sync. A load reads only the documents since then, looking back as far as the oldest newly
    landed one. Late-arriving rows, which landed after their own load had run, are picked up by the next load.
    If that is a same-day rerun, it is a supplemental load, timestamped one second after the previous one.

    Raw tables outside a warehouse have no landing numbers. All their documents are compared, unless
    `on_time` guarantees that there is no late-arriving data.
    """

    def __init__(self, warehouse: Warehouse, *, on_time: bool = False) -> None:
        self.warehouse = warehouse
        self.on_time = on_time

    def table(self, model: HistoryModel) -> Table:
        if isinstance(model, Link):
            return self.warehouse.screened_table(
                model.layer, model.name, f"{model.schema}, landing int"
            )
        return self.warehouse.table(model.layer, model.name)

    def read(self, model: HistoryModel) -> DataFrame:
        """Read a history table, deriving each version's end time if the table is versioned."""
        return model.as_read(self.table(model).read().drop("landing"))

    def open_versions(self, satellite: Satellite) -> DataFrame:
        """Return each hub entity's id with its current satellite version."""
        hub = satellite.hub
        ids = self.read(hub).select(hub.hash_key, col(hub.business_key).alias(hub.id))
        return ids.join(
            get_latest_per_key(
                self.table(satellite).read(), [hub.hash_key], [satellite.start]
            ),
            hub.hash_key,
        )

    def load(
        self,
        staging: Staging,
        run_id: str,
        *,
        through: date | None = None,
        run_date: date | None = None,
        models: Sequence[HistoryModel] = HISTORY_MODELS,
    ) -> None:
        """Run the outstanding daily loads up to the date `through`, or for all available data if it is omitted.

        Late-arriving rows are never deferred past `run_date`, which defaults to `through`. Tables that this run has
        already loaded are skipped, so an interrupted run is safe to retry.
        """
        pending_models = [
            model for model in models if not self.table(model).has_run(run_id)
        ]
        for stage in _LOAD_STAGES:
            map_concurrently(
                self.warehouse.spark,
                (model for model in pending_models if isinstance(model, stage)),
                lambda model: self._load_table(
                    model, staging, through, run_date or through, run_id
                ),
            )

    def report(
        self, run_id: str, models: Sequence[HistoryModel] = HISTORY_MODELS
    ) -> DataFrame:
        """Report each table's row counts before and after a run, and how many versions the run closed."""
        return union_all(self._effect(model, run_id) for model in models).selectExpr(
            "table_name",
            "rows_before",
            "rows_added",
            "rows_closed",
            "rows_before + rows_added AS rows_after",
        )

    def _effect(self, model: HistoryModel, run_id: str) -> DataFrame:
        table = self.table(model)
        if table.has_run(run_id):
            existing = table.read_before(run_id)
            added = table.written_by(run_id)
        else:
            existing = table.read()
            added = table.read().filter("false")
        rows = union_all(
            [
                existing.withColumn("is_new", lit(False)),
                added.withColumn("is_new", lit(True)),
            ]
        )
        next_is_new = lit(False)
        if model.versioned_by:
            next_is_new = lead("is_new").over(
                Window.partitionBy(model.versioned_by).orderBy(model.start)
            )
        return rows.withColumn("next_is_new", next_is_new).selectExpr(
            f"'{model.name}' AS table_name",
            "count_if(NOT is_new) AS rows_before",
            "count_if(is_new) AS rows_added",
            "count_if(next_is_new AND NOT is_new) AS rows_closed",
        )

    def _load_table(
        self,
        model: HistoryModel,
        staging: Staging,
        through: date | None,
        run_date: date | None,
        run_id: str,
    ) -> None:
        table = self.table(model)
        stored = table.read_if_exists()
        last_load, last_landing = (
            (None, None) if stored is None else _get_high_water_marks(stored, model)
        )
        watermark = staging.landed_after(model.feed, last_landing)
        after = next_load = None
        if last_load:
            after = self._complete_through(last_load.date(), watermark)
            next_load = next_load_time(last_load, run_date)
            # A rerun of an earlier day must not treat that day's versions as the latest.
            through = through and max(through, last_load.date())
        versions = staging.between_loads(after, through).versions(
            model.feed, model.fields
        )
        # For a full load, it is cheaper to inspect the keys first and then shuffle only once.
        in_bulk = after is None and staging.is_parsed
        if isinstance(model, Link):
            versions = self._with_waiting(model, versions)
            parents = self._parents(model, through)
            new_rows = model.new_rows(
                versions, parents, stored, next_load, in_bulk=in_bulk
            )
        else:
            if in_bulk and model.versioned_by:
                versions = repartition_unless_skewed(
                    versions.filter(isnotnull(model.id)), model.id
                )
            new_rows = model.new_rows(versions, stored, next_load)
        if watermark and watermark.landing:
            last_landing = watermark.landing
        table.append(
            new_rows.withColumn("landing", lit(last_landing).cast("int")), run_id
        )
        log.info("Loaded %s (last stored load before: %s)", model.name, last_load)

    def _complete_through(
        self, last_load: date, watermark: LandingWatermark | None
    ) -> date | None:
        """Return the last load date through which a table is known to have processed every document."""
        if watermark is None:
            return last_load if self.on_time else None
        return watermark.complete_through(last_load)

    def _with_waiting(self, link: Link, versions: DataFrame) -> DataFrame:
        """Add the versions that the last load deferred for a missing parent, saved in the same write as its link rows.

        This avoids rescanning all earlier documents on each load for references to newly arrived parents.
        """
        table = self.table(link)
        if not table.exists():
            return versions
        return versions.unionByName(
            table.last_rejected(link.waiting_schema).select("version.*")
        )

    def _parents(self, link: Link, through: date | None) -> DataFrame:
        hub = self.read(link.parent)
        return hub.filter(col("load_date").cast("date") <= through) if through else hub
