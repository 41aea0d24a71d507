"""Run the jobs of the retail warehouse. Each prints its report; a blocking failure ends with status 1."""

import inspect
import logging
import uuid
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.catalog import STREAM_JOBS, all_queries, describe_query, run_statement
from tillhouse.functions.load_times import LOAD_ZONE
from tillhouse.marts.star import MART_TABLES
from tillhouse.operators.scratch import materialize
from tillhouse.plans.ingest import run_ingestion
from tillhouse.plans.layers import LAYERS, MODELS, written_table
from tillhouse.plans.merges import run_merges
from tillhouse.plans.nightly import run_nightly
from tillhouse.plans.publish import publish_warehouse
from tillhouse.plans.transform import TransformRun
from tillhouse.quality.checkpoints import CHECKPOINTS, run_checkpoint
from tillhouse.quality.column_tests import get_failing_values, run_column_tests
from tillhouse.quality.declared_tests import TESTS_BY_LAYER
from tillhouse.quality.history import backfill_history
from tillhouse.quality.triage import validate_orders
from tillhouse.session import build_session
from tillhouse.sources.feeds import read_feed, read_json_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.staging.layer import Staging
from tillhouse.stores.loading import run_bulk_load

READERS_BY_FORMAT = {"parquet": read_feed, "jsonl": read_json_lines}
LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n"}
MAX_DISPLAY_ROWS = 100

OK, FAILED = 0, 1


def ingest(spark: SparkSession, args: Namespace) -> int:
    """Land the five delivered feeds in the raw tables."""
    report = run_ingestion(
        Warehouse(spark, args.warehouse),
        args.deliveries,
        args.run_id,
        read=READERS_BY_FORMAT[args.format],
        zone=args.load_zone,
        retry_delay=timedelta(seconds=args.retry_delay),
    )
    _show(report.orderBy("table_name", "ingest_date"))
    return OK


def transform(spark: SparkSession, args: Namespace) -> int:
    """Build and check staging, the vault and the marts, as the load of the run date sees the raw rows."""
    run_id = args.run_id or (
        f"rebuild {uuid.uuid4()}" if args.model else f"transform {args.run_date}"
    )
    run = TransformRun(
        *_open(spark, args, to_load=True), args.run_date, run_id, through=args.run_date
    )
    if args.gated:
        return _get_exit_code(run.run_gated(args.layer or LAYERS), "outcome = 'failed'")
    _show(
        run.rebuild(args.model)
        if args.model
        else run.run(args.layer or LAYERS, column_tests=args.column_tests)
    )
    return OK


def nightly(spark: SparkSession, args: Namespace) -> int:
    """Land a delivery, then take everything that has landed through all layers and their checks."""
    warehouse = Warehouse(spark, args.warehouse)
    read = READERS_BY_FORMAT[args.format]
    _show(
        run_nightly(
            warehouse,
            args.deliveries,
            args.run_date,
            args.run_id,
            zone=args.load_zone,
            read=read,
        )
    )
    return OK


def publish(spark: SparkSession, args: Namespace) -> int:
    """Copy all layers to plain Parquet for other tools, and print the lasting address of each table."""
    for (layer, name), address in publish_warehouse(
        *_open(spark, args), args.target
    ).items():
        print(f"{layer}_{name}\t{address}")
    return OK


def locate(spark: SparkSession, args: Namespace) -> int:
    """Print the Parquet folder that holds each mart table until it is next replaced."""
    for name in MART_TABLES:
        print(
            name,
            *Warehouse(spark, args.warehouse).table("marts", name).current_folders(),
            sep="\t",
        )
    return OK


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Record how each staging rule stood at every past load, and show how often it failed."""
    failures = backfill_history(*_open(spark, args)).filter("NOT success")
    _show(
        failures.groupBy("source_table", "rule_no", "rule", "column_name")
        .count()
        .orderBy("source_table", "rule_no")
    )
    return OK


def checkpoint(spark: SparkSession, args: Namespace) -> int:
    """Run a group of rule suites, and send the rules that fail to quarantine."""
    staging, warehouse = _open(spark, args)
    read = partial(written_table, staging, warehouse)
    verdicts = run_checkpoint(warehouse, args.name, read, args.run_date, args.run_id)
    return _get_exit_code(verdicts, "NOT suite_success" if args.strict else "false")


def test(spark: SparkSession, args: Namespace) -> int:
    """Run the column tests of some or all layers without recording them."""
    tests = {
        name: declared
        for layer in args.layer or LAYERS
        for name, declared in TESTS_BY_LAYER[layer].items()
    }
    read = partial(written_table, *_open(spark, args))
    if args.values:
        return _get_exit_code(
            materialize(get_failing_values(tests, read)), "severity = 'error'"
        )
    return _get_exit_code(
        materialize(run_column_tests(tests, read)).orderBy(desc("failures")),
        "outcome = 'error'",
    )


def screen(spark: SparkSession, args: Namespace) -> int:
    """Split the staged orders into those that pass the blocking tests and those that do not, and store both."""
    staging, warehouse = _open(spark, args)
    _, quarantined = validate_orders(warehouse, staging.view)
    _show(quarantined.groupBy("broken_rules").count())
    return OK


def merge(spark: SparkSession, args: Namespace) -> int:
    """Merge what has changed into the order fact and the current customers and products, without a rebuild."""
    staging, warehouse = _open(spark, args, to_load=True)
    _show(
        run_merges(
            staging,
            warehouse,
            args.run_date,
            args.run_id or f"merge {uuid.uuid4()}",
            since=args.since,
        )
    )
    return OK


def reconcile(spark: SparkSession, args: Namespace) -> int:
    """Compare the hubs and marts with staging as of the run date; fails if rows are missing, surplus or stale."""
    run = TransformRun(
        *_open(spark, args), args.run_date, "reconcile", through=args.run_date
    )
    is_stale = "differing_keys > 0 AND NOT startswith(target_table, 'dim_')"
    return _get_exit_code(
        materialize(run.reconcile()),
        f"missing_keys > 0 OR surplus_rows > 0 OR ({is_stale})",
    )


def bulk_load(spark: SparkSession, args: Namespace) -> int:
    """Load the five folders of delimited store files, going on past bad lines."""
    _show(
        run_bulk_load(
            Warehouse(spark, args.warehouse), args.files, LINE_ENDINGS[args.line_end]
        )
    )
    return OK


def stream(spark: SparkSession, args: Namespace) -> int:
    """Keep a table of the live layer up to date from the files that arrive in an inbox."""
    job = STREAM_JOBS[args.name](Warehouse(spark, args.warehouse), args.load_zone)
    job.follow(
        args.inbox, every=args.every, files_per_batch=args.files_per_batch
    ).awaitTermination()
    return OK


def sql(spark: SparkSession, args: Namespace) -> int:
    """Run a statement over the warehouse's tables, which are named <layer>_<table>."""
    return _output_result(
        run_statement(*_open(spark, args), args.statement), args.output
    )


def query(spark: SparkSession, args: Namespace) -> int:
    """Run a ready-made query over a warehouse or a folder of raw tables."""
    days = {name: date.fromisoformat(day) for name, day in args.date or ()}
    return _output_result(
        all_queries()[args.name](spark, args.data, **days), args.output
    )


def superseded(spark: SparkSession, args: Namespace) -> int:
    """List the folders of replaced and abandoned writes, which may be removed once nobody reads them."""
    for folder in Warehouse(spark, args.warehouse).superseded_folders():
        print(folder)
    return OK


def _open(
    spark: SparkSession, args: Namespace, *, to_load: bool = False
) -> tuple[Staging, Warehouse]:
    """Only the jobs that load the warehouse add to its parsed rows."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.raw:
        return Staging.over_folder(spark, args.raw).parsed_once(), warehouse
    return Staging.over_warehouse(warehouse, store=to_load), warehouse


def _show(report: DataFrame) -> None:
    report.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_exit_code(report: DataFrame, failure: str) -> int:
    _show(report)
    return OK if report.filter(failure).isEmpty() else FAILED


def _output_result(result: DataFrame, output: str | None) -> int:
    if output:
        result.write.parquet(output)
    else:
        _show(result)
    return OK


def _assignment(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _format_query_list() -> str:
    lines = ["queries, with their dates' defaults:"]
    for name, run in all_queries().items():
        days = "".join(
            f" [{parameter}={day}]"
            for parameter, day in (run.__kwdefaults__ or {}).items()
        )
        lines.append(f"  {name}{days}\n      {describe_query(run)}")
    return "\n".join(lines)


def _build_parent_parser(*flags: str, **options: object) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*flags, **options)
    return parser


def build_parser() -> ArgumentParser:
    """One command per handler above, whose docstring is its help."""
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse = _build_parent_parser(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    raw = _build_parent_parser(
        "--raw", help="read raw tables from this folder instead of the warehouse"
    )
    run_date = _build_parent_parser(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="the day, as YYYY-MM-DD",
    )
    output = _build_parent_parser(
        "--output",
        help="write the result as Parquet to this new folder instead of printing it",
    )
    zone = _build_parent_parser(
        "--load-zone",
        default=LOAD_ZONE,
        help="the zone of all ingestion times (%(default)s)",
    )
    delivery = _build_parent_parser(
        "--deliveries", required=True, help="the folder that holds <feed>.<format>"
    )
    delivery.add_argument(
        "--run-id",
        required=True,
        help="names the delivery; one that has landed never lands again",
    )
    delivery.add_argument("--format", choices=READERS_BY_FORMAT, default="parquet")

    def command(
        handler: Callable[[SparkSession, Namespace], int], *shared: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        own = commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            parents=shared,
            formatter_class=RawDescriptionHelpFormatter,
        )
        own.set_defaults(handler=handler)
        return own

    own = command(ingest, warehouse, delivery, zone)
    own.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    own = command(transform, warehouse, run_date, raw)
    own.add_argument(
        "--run-id",
        help="by default the run date, so that starting again resumes the run",
    )
    own.add_argument(
        "--layer",
        choices=LAYERS,
        action="append",
        help="build only this layer; may be repeated",
    )
    own.add_argument(
        "--column-tests",
        action="store_true",
        help="also run and record the column tests",
    )
    mode = own.add_mutually_exclusive_group()
    mode.add_argument(
        "--gated",
        action="store_true",
        help="stop after a layer that fails a blocking column test",
    )
    mode.add_argument(
        "--model",
        choices=MODELS,
        action="append",
        help="build only this table; may be repeated",
    )

    command(nightly, warehouse, delivery, run_date, zone)
    command(publish, warehouse, raw).add_argument(
        "--target", required=True, help="the folder to publish to"
    )
    command(locate, warehouse)
    command(backfill, warehouse, raw)

    own = command(checkpoint, warehouse, run_date, raw)
    own.add_argument("name", choices=CHECKPOINTS)
    own.add_argument("--run-id")
    own.add_argument(
        "--strict", action="store_true", help="end with status 1 if a rule fails"
    )

    own = command(test, warehouse, raw)
    own.add_argument(
        "--layer",
        choices=LAYERS,
        action="append",
        help="test only this layer; may be repeated",
    )
    own.add_argument(
        "--values",
        action="store_true",
        help="show the values that fail instead of the outcomes",
    )

    command(screen, warehouse, raw)

    own = command(merge, warehouse, run_date, raw)
    own.add_argument(
        "--run-id", help="by default a new one, since merging again is harmless"
    )
    own.add_argument(
        "--since",
        type=date.fromisoformat,
        help="with --raw: promise that all rows up to this day's load are merged; a warehouse knows what is new",
    )

    command(reconcile, warehouse, run_date, raw)

    own = command(bulk_load, warehouse)
    own.add_argument(
        "--files", required=True, help="the folder that holds one folder per table"
    )
    own.add_argument("--line-end", choices=LINE_ENDINGS, default="lf")

    own = command(stream, warehouse, zone)
    own.add_argument("name", choices=STREAM_JOBS)
    own.add_argument(
        "--inbox",
        required=True,
        help="the folder that holds one folder of Parquet files per feed",
    )
    own.add_argument(
        "--every",
        help="keep running, with a batch this often ('1 minute'); else stop when caught up",
    )
    own.add_argument("--files-per-batch", type=int)

    command(sql, warehouse, raw, output).add_argument("statement")

    own = command(query, output)
    own.add_argument("name", choices=all_queries(), metavar="NAME")
    own.add_argument(
        "--data",
        required=True,
        help="a warehouse, or a folder that holds <table>.parquet",
    )
    own.add_argument(
        "--date",
        type=_assignment,
        action="append",
        metavar="NAME=DAY",
        help="one of the query's dates",
    )
    own.epilog = _format_query_list()

    command(superseded, warehouse)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.handler(build_session(args.master, dict(args.conf or ())), args)
