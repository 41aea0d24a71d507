"""The transform job: build and validate staging, load the vault, then build and validate the marts."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.marts.dimensions import dim_customer, dim_date, dim_product
from tillhouse.marts.star import DIMENSIONS, FACTS, StarSchema
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.scratch import scratch_scope
from tillhouse.plans.layers import LAYERS, MODELS, TABLES_BY_LAYER, written_table
from tillhouse.quality.checkpoints import run_checkpoint
from tillhouse.quality.column_tests import run_column_tests
from tillhouse.quality.declared_tests import TESTS_BY_LAYER
from tillhouse.quality.monitoring import STAGED_COUNTS, reconcile
from tillhouse.sources.feeds import INVENTORY
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import STAGING_VIEWS, Staging
from tillhouse.vault.loading import Vault
from tillhouse.vault.models import HISTORY_MODELS, SAT_CUSTOMER, SAT_PRODUCT

log = logging.getLogger(__name__)

CHECKPOINT_AFTER = {"staging": "staging_checkpoint", "marts": "marts_checkpoint"}

# Sort each file of these tables by date, so that narrow date filters can skip most Parquet pages.
_SORT_COLUMN_BY_TABLE = {
    "fact_orders": "order_date",
    "fact_returns": "return_date",
    "fact_inventory": "snapshot_date",
    "wide_orders": "order_date",
}

_GATE_SCHEMA = "stage_no int, layer string, outcome string, passed_tests bigint, warned_tests bigint, failed_tests bigint"


class TransformRun:
    """A resumable run of the transform job. Every step skips work already completed under the same `run_id`.

    Freshness is evaluated as of `run_date`. All raw rows are processed, unless `through` limits them to
    those visible to that date's load.
    """

    def __init__(
        self,
        staging: Staging,
        warehouse: Warehouse,
        run_date: date,
        run_id: str,
        *,
        through: date | None = None,
    ) -> None:
        self.spark = warehouse.spark
        self.all_staged = staging
        self.staging = staging.between_loads(through=through)
        self.warehouse = warehouse
        self.vault = Vault(warehouse)
        self.run_date = run_date
        self.run_id = run_id
        self.through = through

    def run(
        self, layers: Sequence[str] = LAYERS, *, column_tests: bool = False
    ) -> DataFrame:
        """Build and validate the given layers in order, and return the row count of each of their tables.

        Failures in checkpoints or in the optional column tests do not stop the run.
        """
        layers = sorted(layers, key=LAYERS.index)
        for layer in layers:
            self.build(layer)
            if column_tests:
                self.test(layer)
            self.check(layer)
        return self._row_counts(
            [name for layer in layers for name in TABLES_BY_LAYER[layer]]
        )

    def run_gated(self, layers: Sequence[str] = LAYERS) -> DataFrame:
        """Like `run`, but skip all downstream layers if an error-severity column test fails.

        Returns each layer's outcome (passed, failed or skipped) and its test counts by result.
        """
        layers = sorted(layers, key=LAYERS.index)
        stages = [
            {"stage_no": LAYERS.index(layer) + 1, "layer": layer, "outcome": "skipped"}
            for layer in layers
        ]
        for layer, stage in zip(layers, stages):
            self.build(layer)
            counts = Counter(row.outcome for row in self.test(layer).collect())
            stage.update(
                passed_tests=counts["pass"],
                warned_tests=counts["warn"],
                failed_tests=counts["error"],
            )
            stage["outcome"] = "failed" if counts["error"] else "passed"
            if counts["error"]:
                break
            self.check(layer)
        return create_literal_df(self.spark, stages, _GATE_SCHEMA)

    def build(self, layer: str) -> None:
        """Publish the layer's views, or load or replace its tables."""
        log.info("Run %s builds layer %s", self.run_id, layer)
        if layer == "staging":
            map_concurrently(self.spark, STAGING_VIEWS, self.staging.publish)
        else:
            self._build_models(TABLES_BY_LAYER[layer])

    def rebuild(self, names: Collection[str]) -> DataFrame:
        """Build only the selected vault and mart tables, in dependency order, and return their row counts.

        Unselected upstream tables are read as stored. No other tables are modified, and a table whose
        build fails keeps its previous contents.
        """
        if unknown := sorted(set(names) - set(MODELS)):
            raise ValueError(f"There is no model named {', '.join(unknown)}.")
        self._build_models(names)
        return self._row_counts(names)

    def check(self, layer: str) -> DataFrame | None:
        """Run the layer's checkpoint, if it has one. Failed rules go to the quarantine log and are non-blocking."""
        if layer not in CHECKPOINT_AFTER:
            return None
        return run_checkpoint(
            self.warehouse,
            CHECKPOINT_AFTER[layer],
            self._written,
            self.run_date,
            self.run_id,
        )

    def test(self, layer: str) -> DataFrame:
        """Run the layer's column tests, log failures, and append all results to `column_test_results`."""
        results_table = self.warehouse.table("staging", "column_test_results")
        write_id = f"{layer} {self.run_id}"
        if not results_table.has_run(write_id):
            tables = map_concurrently(self.spark, TESTS_BY_LAYER[layer], self._written)
            outcomes_df = run_column_tests(TESTS_BY_LAYER[layer], tables.__getitem__)
            results_table.append(
                outcomes_df.withColumn("run_id", lit(self.run_id)), write_id
            )
        results_df = results_table.written_by(write_id)
        for row in results_df.filter("failures > 0").collect():
            log.warning(
                "%(outcome)s: %(test)s of %(model)s.%(column_name)s fails %(failures)d times",
                row.asDict(),
            )
        return results_df

    def reconcile(self) -> DataFrame:
        """Reconcile the stored hubs and marts against staging by key."""
        inventory_df = self.staging.working_copy(INVENTORY)
        return reconcile(
            lambda name: inventory_df if name == STAGED_COUNTS else self._written(name)
        )

    def _written(self, name: str) -> DataFrame:
        return written_table(self.staging, self.warehouse, name)

    def _row_counts(self, names: Collection[str]) -> DataFrame:
        """Count the rows of all tables in one aggregation. Uncounted placeholders keep empty tables in the report."""
        tables = [
            (layer, name)
            for layer in LAYERS
            for name in TABLES_BY_LAYER[layer]
            if name in names
        ]
        placeholders = ({"layer": layer, "table_name": name} for layer, name in tables)
        stored_dfs = (
            self._written(name).selectExpr(
                f"'{layer}' AS layer", f"'{name}' AS table_name", "true AS is_stored"
            )
            for layer, name in tables
        )
        df = union_all(
            [
                create_literal_df(
                    self.spark, placeholders, "layer string, table_name string"
                ),
                *stored_dfs,
            ]
        )
        return df.groupBy("layer", "table_name").agg(
            count("is_stored").alias("row_count")
        )

    def _build_models(self, names: Collection[str]) -> None:
        def get_selected(*candidates: str) -> list[str]:
            return [name for name in candidates if name in names]

        history = [model for model in HISTORY_MODELS if model.name in names]
        with scratch_scope(self.spark):
            self.vault.load(
                self.all_staged,
                self.run_id,
                through=self.through,
                run_date=self.run_date,
                models=history,
            )
            self._replace_marts(get_selected(*DIMENSIONS), self._dimension)
            if not get_selected(*FACTS, "wide_orders"):
                return
            star = StarSchema(
                self.staging,
                self._written("dim_customer"),
                self._written("dim_product"),
            )
            if get_selected(*FACTS) == list(FACTS):
                # Rebuilt facts match staging, so the wide table can be built concurrently with them.
                self._replace_marts(get_selected(*FACTS, "wide_orders"), star.to_store)
            else:
                self._replace_marts(
                    get_selected(*FACTS),
                    partial(star.to_store, alone="fact_returns" not in names),
                )
                self._replace_marts(
                    get_selected("wide_orders"),
                    lambda _: star.wide_orders_over(*self._stored_facts()),
                )

    def _stored_facts(self) -> list[DataFrame]:
        return [self.warehouse.table("marts", name).read() for name in FACTS]

    def _dimension(self, name: str) -> DataFrame:
        if name == "dim_customer":
            return dim_customer(self.vault.open_versions(SAT_CUSTOMER))
        return (
            dim_product(self.vault.open_versions(SAT_PRODUCT))
            if name == "dim_product"
            else dim_date(self.spark)
        )

    def _replace_marts(
        self, names: Sequence[str], build: Callable[[str], DataFrame]
    ) -> None:
        def replace_mart(name: str) -> None:
            table = self.warehouse.table("marts", name)
            if not table.has_run(self.run_id):
                df = build(name)
                sort_col = _SORT_COLUMN_BY_TABLE.get(name)
                table.replace(
                    df.sortWithinPartitions(sort_col) if sort_col else df, self.run_id
                )
                log.info("Replaced %s", name)

        map_concurrently(self.spark, names, replace_mart)
