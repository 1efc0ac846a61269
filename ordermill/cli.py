"""Command-line interface for running warehouse jobs from a shell or a scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.cleanse import FULL_REBUILD_RULES, CleanseRules
from ordermill.period import STANDARD_PERIOD, Period
from ordermill.plans import (
    cleansing,
    databases,
    delivery,
    dimensions,
    erasure,
    landing,
    mart,
    refresh,
)
from ordermill.schemas import (
    CLEAN_ORDERS,
    ORDER_FEED,
    ORDER_MART,
    RAW_ORDERS,
    SNAPSHOT_TABLES,
)
from ordermill.session import build_session
from ordermill.sources import jdbc, synthetic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import loads, monitors
from ordermill.streaming.runner import AVAILABLE_NOW_TRIGGER, read_parquet_stream

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], object]


def _database(settings_file: str) -> jdbc.Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    return jdbc.Database(**json.loads(Path(settings_file).read_text()))


def _report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return getattr(import_module(f"ordermill.{package}.queries"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"no function {function!r} in ordermill/{package}/queries.py"
        ) from None


# Maps each streaming job name to its start function and input schema.
_STREAMS = {
    "cleanse": (loads.stream_cleanse, RAW_ORDERS),
    "mart": (loads.stream_mart, CLEAN_ORDERS),
    "statuses": (loads.stream_statuses, RAW_ORDERS),
    "check-counts": (monitors.stream_check_counts, ORDER_MART),
    "revenue": (monitors.stream_revenue, RAW_ORDERS),
    "reject-rates": (monitors.stream_reject_rates, RAW_ORDERS),
}

_DATABASE_FILE_OPTION = {
    "type": _database,
    "required": True,
    "help": "JSON file with url, options and connections",
}
_OPTIONS = {
    "query": {
        "type": _report,
        "help": "a package and one of its queries, such as analytics.top_products",
    },
    "job": {"choices": _STREAMS},
    "--output": {"help": "new folder for the whole result, as Parquet"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--start": {
        "type": date.fromisoformat,
        "default": STANDARD_PERIOD.start,
        "help": "first day of the period",
    },
    "--end": {
        "type": date.fromisoformat,
        "default": STANDARD_PERIOD.end,
        "help": "last day of the period",
    },
    "--day": {"type": date.fromisoformat, "help": "today unless given"},
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day that counts as active",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a value that doesn't fit instead of dropping its row",
    },
    "--folder": {"required": True},
    "--crlf": {
        "action": "store_true",
        "help": "the files end their lines as Windows does",
    },
    "--rows": {"type": int, "default": 100_000},
    "--seed": {"type": int, "default": 0},
    "--run-id": {"required": True, "help": "repeat it to resume a run that stopped"},
    "--table": {"choices": SNAPSHOT_TABLES, "default": "order_mart"},
    "--source": _DATABASE_FILE_OPTION,
    "--source-table": {"required": True},
    "--split-by": {
        "nargs": "+",
        "default": jdbc.ORDER_SPLIT,
        "help": "numeric or date columns to read ranges of",
    },
    "--target": _DATABASE_FILE_OPTION,
    "--target-table": {"required": True},
    "--keep-definition": {
        "action": "store_true",
        "help": "empty the target table instead of recreating it",
    },
}
_PERIOD_OPTIONS = ("--start", "--end")

_commands: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _commands[handler] = options
        return handler

    return decorator


def _get_period(options: Options) -> Period:
    return Period(options.start, options.end)


def _read_feed(warehouse: Warehouse, options: Options) -> DataFrame:
    return warehouse.spark.read.schema(ORDER_FEED).parquet(options.folder)


@_register_command()
def init(warehouse: Warehouse, _: Options) -> object:
    """Create any missing tables."""
    return warehouse.ensure_tables()


@_register_command("--rows", "--seed")
def generate(warehouse: Warehouse, options: Options) -> object:
    """Load a synthetic batch of dirty orders into the landing table."""
    return landing.land_batch(
        warehouse,
        synthetic.generate_dirty_batch(warehouse.spark, options.rows, options.seed),
    )


@_register_command("--folder", "--strict")
def land(warehouse: Warehouse, options: Options) -> object:
    """Load a Parquet batch into the landing table as strings."""
    return landing.land_batch(warehouse, _read_feed(warehouse, options), options.strict)


@_register_command("--folder", "--crlf")
def land_csv(warehouse: Warehouse, options: Options) -> object:
    """Load a directory of CSV files into the landing table."""
    return landing.land_files(
        warehouse, options.folder, "\r\n" if options.crlf else "\n"
    )


@_register_command("--folder", "--crlf")
def land_deliveries(warehouse: Warehouse, options: Options) -> object:
    """Load new or redelivered monthly CSV files from a drop folder into the landing table."""
    return landing.land_deliveries(
        warehouse, options.folder, "\r\n" if options.crlf else "\n"
    )


@_register_command(*_PERIOD_OPTIONS, "--strict")
def cleanse(warehouse: Warehouse, options: Options) -> object:
    """Reload one period of the clean table."""
    return cleansing.reload_clean_period(
        warehouse, _get_period(options), CleanseRules(strict=options.strict)
    )


@_register_command("--strict")
def cleanse_all(warehouse: Warehouse, options: Options) -> object:
    """Rebuild the entire clean table."""
    return cleansing.rebuild_clean(
        warehouse, replace(FULL_REBUILD_RULES, strict=options.strict)
    )


@_register_command(*_PERIOD_OPTIONS)
def quarantine(warehouse: Warehouse, options: Options) -> object:
    """Quarantine the raw rows rejected by cleansing, with the rejection reason."""
    return cleansing.quarantine_rejects(warehouse, _get_period(options))


@_register_command(*_PERIOD_OPTIONS, "--run-id")
def backfill(warehouse: Warehouse, options: Options) -> object:
    """Backfill the clean table month by month. Interrupted runs can be resumed."""
    return list(cleansing.backfill(warehouse, _get_period(options), options.run_id))


@_register_command("--day")
def reload_late(warehouse: Warehouse, options: Options) -> object:
    """Reload the months before a cutoff date that received late-arriving orders after it."""
    return cleansing.reload_late_months(warehouse, options.day or date.today())


@_register_command()
def merge_corrections(warehouse: Warehouse, _: Options) -> object:
    """Upsert the latest valid row for each order."""
    return cleansing.merge_corrections(warehouse).groupBy("merge_action").count()


@_register_command()
def build_dimensions(warehouse: Warehouse, _: Options) -> object:
    """Add new rows to the dimension tables and the bridge table."""
    return dimensions.build_dimensions(warehouse)


@_register_command()
def merge_variants(warehouse: Warehouse, _: Options) -> object:
    """Merge regions and statuses that differ only in case or surrounding whitespace."""
    return dimensions.merge_variants(warehouse).where("id <> survivor_id")


@_register_command(*_PERIOD_OPTIONS)
def load_mart(warehouse: Warehouse, options: Options) -> object:
    """Append one period to the mart."""
    return mart.load_mart(warehouse, _get_period(options))


@_register_command(*_PERIOD_OPTIONS)
def reload_mart(warehouse: Warehouse, options: Options) -> object:
    """Overwrite one period of the mart."""
    return mart.reload_mart_period(warehouse, _get_period(options))


@_register_command()
def repair_mart(warehouse: Warehouse, _: Options) -> object:
    """Insert missing orders, fix dimension ids and remove exact duplicates."""
    repairs = (mart.catch_up_mart, mart.repair_mart_ids, mart.deduplicate_mart)
    return {repair.__name__: repair(warehouse).row_count for repair in repairs}


@_register_command(*_PERIOD_OPTIONS)
def check(warehouse: Warehouse, options: Options) -> object:
    """Run data quality checks on one period of the mart and log the results."""
    return mart.check_mart(warehouse, _get_period(options))


@_register_command("--day")
def check_month(warehouse: Warehouse, options: Options) -> object:
    """Run data quality checks on the calendar month containing the given day."""
    return mart.check_month(warehouse, options.day)


@_register_command(*_PERIOD_OPTIONS)
def refresh_period(warehouse: Warehouse, options: Options) -> object:
    """Refresh one period in every layer downstream of the landing table."""
    return refresh.refresh_warehouse(warehouse, _get_period(options))


@_register_command("--folder", *_PERIOD_OPTIONS, "--run-id")
def build(warehouse: Warehouse, options: Options) -> object:
    """Build the warehouse from one Parquet batch. Interrupted runs can be resumed."""
    return dict(
        refresh.run_batch_pipeline(
            warehouse,
            _read_feed(warehouse, options),
            _get_period(options),
            options.run_id,
        )
    )


@_register_command()
def sync_replica(warehouse: Warehouse, _: Options) -> object:
    """Overwrite the months in which the replica differs from the mart."""
    return delivery.sync_replica(warehouse.mart, warehouse.table("mart_replica")).where(
        "sync_action <> 'keep'"
    )


@_register_command("--folder")
def publish(warehouse: Warehouse, options: Options) -> object:
    """Publish the months that pass the uniqueness and completeness checks."""
    return delivery.publish_checked_months(warehouse, options.folder)


@_register_command()
def refresh_summary(warehouse: Warehouse, _: Options) -> object:
    """Refresh the monthly product summary from the mart."""
    return delivery.refresh_revenue_summary(warehouse)


@_register_command("--before")
def erase_inactive(warehouse: Warehouse, options: Options) -> object:
    """Erase the ids of inactive customers and list the directories of older versions that must be expired."""
    return "\n".join(
        erasure.erase_inactive_customers(warehouse, options.before).folders_to_expire
    )


@_register_command("--table")
def compact(warehouse: Warehouse, options: Options) -> object:
    """Compact a table fragmented by many small loads."""
    return warehouse.table(options.table).compact().count()


@_register_command("--source", "--source-table", "--split-by", "--table")
def import_table(warehouse: Warehouse, options: Options) -> object:
    """Overwrite a warehouse table with a database table."""
    table = warehouse.table(options.table)
    source_df = options.source.read(
        warehouse.spark, options.source_table, options.split_by, table.schema
    )
    return table.overwrite(source_df).count()


@_register_command("--table", "--target", "--target-table", "--keep-definition")
def export_table(warehouse: Warehouse, options: Options) -> object:
    """Overwrite a database table with a warehouse table."""
    write = (
        options.target.refill if options.keep_definition else options.target.recreate
    )
    return write(options.target_table, warehouse.table(options.table).read())


@_register_command(
    "--source", "--source-table", "--split-by", "--target", "--target-table"
)
def replicate(warehouse: Warehouse, options: Options) -> object:
    """Copy a table from one database to another."""
    return jdbc.replicate_table(
        warehouse.spark,
        options.source,
        options.source_table,
        options.target,
        options.target_table,
        options.split_by,
    )


@_register_command(*_PERIOD_OPTIONS, "--target", "--target-table")
def export_period(warehouse: Warehouse, options: Options) -> object:
    """Overwrite one period in a database copy of the mart."""
    return databases.reload_database_period(
        warehouse, options.target, options.target_table, _get_period(options)
    )


@_register_command("--target")
def migrate(warehouse: Warehouse, options: Options) -> object:
    """Migrate the entire warehouse, including keys, to a database and show control totals from the target."""
    databases.migrate_warehouse(warehouse, options.target)
    return databases.migration_figures(warehouse, options.target)


@_register_command("job", "--folder", "--every")
def stream(warehouse: Warehouse, options: Options) -> object:
    """Run a streaming job that updates its tables from new Parquet files in a directory."""
    start_query, schema = _STREAMS[options.job]
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    stream_df = read_parquet_stream(warehouse.spark, options.folder, schema)
    query = start_query(
        warehouse, stream_df, f"{warehouse.root}/streams/{options.job}", trigger
    )
    query.awaitTermination()
    return {
        "batches": sum(progress.numInputRows > 0 for progress in query.recentProgress)
    }


@_register_command("query", "--output")
def report(warehouse: Warehouse, options: Options) -> object:
    """Run a report, audit or model on the warehouse without modifying its tables."""
    result_df = options.query(warehouse.spark, warehouse.root)
    if not options.output:
        return result_df
    result_df.write.parquet(options.output)
    return warehouse.spark.read.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--namespace", default="dwh", help="catalog namespace of the tables"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in _commands.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result, or the first 100 rows if it is a DataFrame."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    result = options.run(
        Warehouse(build_session(options.master), options.warehouse, options.namespace),
        options,
    )
    if isinstance(result, DataFrame):
        result.show(100, truncate=False)
    else:
        print(result)
