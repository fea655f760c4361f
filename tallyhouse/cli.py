"""The command line: ``python -m tallyhouse --help``."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.audit import AuditError
from tallyhouse.operators.diff import changes_by_key, table_diff
from tallyhouse.plans.audits.datasets import validate_dataset
from tallyhouse.plans.audits.ledgers import LEDGERS
from tallyhouse.plans.loads.datasets import load_dataset
from tallyhouse.plans.loads.feeds import load_feed, corrupt_records_table
from tallyhouse.plans.loads.scripts import import_scripts
from tallyhouse.plans.marketplace.dataset import build_marketplace
from tallyhouse.plans.marketplace.size import MarketplaceSize
from tallyhouse.plans.questions import during
from tallyhouse.plans.registry import DATASETS, discover_feed_jobs
from tallyhouse.plans.retail.dataset import build_retail
from tallyhouse.plans.retail.size import RetailSize
from tallyhouse.session import start_session
from tallyhouse.sources.feeds import FIELD_PARSERS
from tallyhouse.sources.files import FILE_FORMATS, export, read_table
from tallyhouse.sources.schemas import feed
from tallyhouse.sources.sql_scripts import write_scripts
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import tables
from tallyhouse.streaming.batches import stream_table

T = TypeVar("T")
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

DATASET_BUILDERS = {
    "marketplace": (build_marketplace, MarketplaceSize),
    "retail": (build_retail, RetailSize),
}

# For each streamed table: what keeps it, the table that arrives, and the static tables that it also reads.
STREAMS = {
    "order_totals": (tables.keep_order_totals, feed.ORDER_ITEMS, feed.WEB_ORDERS),
    "daily_funnel": (tables.keep_daily_funnel, feed.WEB_SESSIONS),
    "daily_store_revenue": (tables.keep_store_revenue, feed.STORE_SALES, feed.STORES),
    "latest_ratings": (tables.keep_latest_ratings, feed.WATCH_HISTORY),
}


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a feed folder."""
    job = _get_choice(discover_feed_jobs(), args.job)
    options = {
        name: value
        for name, value in {"target": args.warehouse, "months": args.months}.items()
        if value
    }
    unknown = options.keys() - inspect.signature(job).parameters
    if "target" in unknown:
        raise SystemExit(
            f"{args.job} writes no tables; use --output to keep its result"
        )
    if unknown:
        raise SystemExit(f"{args.job} cannot be run for single months")
    return job(spark, args.source, **options)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a whole dataset at any size."""
    build_dataset, size_type = DATASET_BUILDERS[args.dataset]
    fields = {field.name: field.name for field in dataclasses.fields(size_type)}
    size = size_type(**{_get_choice(fields, name): count for name, count in args.size})
    build_dataset(Warehouse(spark, args.warehouse), size)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a dataset from files named <table>.<format>, setting aside the rows that break its rules."""
    batches = {
        table: read_table(spark, args.source, table, args.format)
        for table in DATASETS[args.dataset].tables
    }
    return load_dataset(Warehouse(spark, args.warehouse), batches)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one table from CSV or JSON lines that may be damaged, and count the lines that went to quarantine."""
    table = _get_choice(
        {table.name: table for table in DATASETS[args.dataset].tables}, args.table
    )
    warehouse = Warehouse(spark, args.warehouse)
    load_feed(warehouse, args.source, args.format, table)
    return (
        warehouse.read(corrupt_records_table(table))
        .groupBy("reason", "failed_column")
        .count()
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the tables that a folder of SQL scripts creates and fills."""
    import_scripts(Warehouse(spark, args.warehouse), args.source)


def settle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute a stored ledger's headers from its lines."""
    LEDGERS[args.ledger].settle(Warehouse(spark, args.warehouse))


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a Parquet batch to a stored table, matching columns by name and filling declared defaults."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.append(
        _get_choice(_get_stored_tables(warehouse), args.table),
        spark.read.parquet(args.source),
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a stored table as few files in key order."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact(_get_choice(_get_stored_tables(warehouse), args.table))


def truncate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Leave a stored table with its columns and no rows."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.truncate(_get_choice(_get_stored_tables(warehouse), args.table))


def drop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove a stored table, if it exists."""
    warehouse = Warehouse(spark, args.warehouse)
    if table := warehouse.tables().get(args.table):
        warehouse.drop(table)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that keep the replaced output of earlier commands. No table needs them."""
    for folder in Warehouse(spark, args.warehouse).superseded():
        print(folder)


def dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored tables as SQL scripts that drop, create and fill them."""
    warehouse = Warehouse(spark, args.warehouse)
    write_scripts(
        {
            table: warehouse.read(table)
            for table in _get_stored_tables(warehouse).values()
        },
        args.target,
    )


def diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows in which two builds of a table differ, or the values that changed for each key."""
    builds = [Warehouse(spark, root) for root in (args.old, args.warehouse)]
    old, new = (
        warehouse.read(_get_choice(_get_stored_tables(warehouse), args.table))
        for warehouse in builds
    )
    return (
        changes_by_key(old, new, builds[1].declared(args.table).key)
        if args.by_key
        else table_diff(old, new)
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail unless a stored dataset keeps its keys, rules and relations."""
    warehouse = Warehouse(spark, args.warehouse)
    validate_dataset(
        {table: warehouse.read(table) for table in DATASETS[args.dataset].tables}
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ask a stored dataset one of its reports or questions."""
    question = _get_choice(DATASETS[args.dataset].questions, args.name)
    warehouse = Warehouse(spark, args.warehouse)
    return question(during(warehouse, args.months) if args.months else warehouse.read)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query on the tables of a warehouse."""
    Warehouse(spark, args.warehouse).register_views()
    return spark.sql(args.query)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from the Parquet files that land in a folder."""
    keep, arriving, *static = STREAMS[args.table]
    inputs = [stream_table(spark, args.landing, arriving)]
    for table in static:
        if table is feed.WEB_ORDERS and args.order_landing:
            inputs.append(stream_table(spark, args.order_landing, table))
        elif args.source:
            inputs.append(read_table(spark, args.source, table))
        else:
            raise SystemExit(f"{args.table} needs --source for its {table.name}")
    keep(*inputs, Warehouse(spark, args.warehouse), args.interval).awaitTermination()


def _get_choice(choices: Mapping[str, T], name: str) -> T:
    if name not in choices:
        raise SystemExit(f"unknown name {name!r}; choose from {', '.join(choices)}")
    return choices[name]


def _get_stored_tables(warehouse: Warehouse) -> dict[str, Table]:
    stored = warehouse.tables()
    if not stored:
        raise SystemExit(f"{warehouse.root} holds no tables")
    return stored


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return name, value


def _row_count(text: str) -> tuple[str, int]:
    name, _, count = text.partition("=")
    if not count.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form orders=1000")
    return name, int(count)


def _month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form 2024-11"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add(
        command: Command, *, has_result: bool, **positionals: Mapping | None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name, choices in positionals.items():
            options.add_argument(name, choices=choices)
        options.add_argument(
            "--warehouse",
            required=command is not run,
            help="the folder of the stored tables",
        )
        options.add_argument(
            "--conf",
            action="append",
            type=_setting,
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        if has_result:
            options.add_argument(
                "--output",
                help="a new folder for the whole result; otherwise some rows are shown",
            )
            options.add_argument(
                "--output-format", choices=FILE_FORMATS, default="parquet"
            )
        return options

    running = add(run, has_result=True, job=None)
    running.add_argument("--source", required=True, help="the feed folder")
    running.add_argument(
        "--months",
        nargs="+",
        type=_month,
        help="rebuild only these months, such as 2024-11",
    )
    building = add(build, has_result=False, dataset=DATASET_BUILDERS)
    building.add_argument(
        "--size", nargs="+", type=_row_count, default=[], metavar="TABLE=ROWS"
    )
    loading = add(load, has_result=True, dataset=DATASETS)
    loading.add_argument("--source", required=True, help="the folder of the files")
    loading.add_argument("--format", choices=FILE_FORMATS, default="csv")
    ingesting = add(ingest, has_result=True, dataset=DATASETS, table=None)
    ingesting.add_argument("--source", required=True, help="the feed's file or folder")
    ingesting.add_argument("--format", choices=FIELD_PARSERS, default="csv")
    add(restore, has_result=False).add_argument(
        "--source", required=True, help="the folder of the scripts"
    )
    add(settle, has_result=False, ledger=LEDGERS)
    appending = add(append, has_result=False, table=None)
    appending.add_argument("--source", required=True, help="the batch's file or folder")
    for command in (compact, truncate, drop):
        add(command, has_result=False, table=None)
    add(superseded, has_result=False)
    add(dump, has_result=False).add_argument(
        "--target", required=True, help="the folder of the scripts"
    )
    comparing = add(diff, has_result=True, table=None)
    comparing.add_argument(
        "--old", required=True, help="the warehouse of the earlier build"
    )
    comparing.add_argument(
        "--by-key",
        action="store_true",
        help="pair rows by key, and list the columns that changed",
    )
    add(audit, has_result=False, dataset=DATASETS)
    reporting = add(report, has_result=True, dataset=DATASETS, name=None)
    reporting.add_argument(
        "--months",
        nargs="+",
        type=_month,
        help="read only these months, such as 2024-11",
    )
    add(sql, has_result=True, query=None)
    streaming = add(stream, has_result=False, table=STREAMS)
    streaming.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    streaming.add_argument("--source", help="the feed folder, for the static tables")
    streaming.add_argument(
        "--order-landing",
        help="for order_totals, a folder in which the orders arrive too",
    )
    streaming.add_argument(
        "--interval",
        help='keep running, with a batch as often as "1 minute"; else only catch up',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in discover_feed_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        result = args.command(start_session(settings=dict(args.conf)), args)
    except (AnalysisException, AuditError, FileNotFoundError, ValueError) as problem:
        raise SystemExit(str(problem)) from problem
    if result is not None and args.output:
        export(result, args.output, args.output_format)
    elif result is not None:
        result.show(truncate=False)
