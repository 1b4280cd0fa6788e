"""Command-line interface: ``python -m tremorlake <command>``, or ``spark-submit tremorlake/__main__.py <command>``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.geocoding import Geocoder
from tremorlake.plans import (
    bronze,
    full_run,
    gold,
    layers,
    maintenance,
    refresh,
    rollback,
    silver,
)
from tremorlake.plans.layers import DEFAULT_NAMES, TableNames
from tremorlake.plans.publish import Publisher
from tremorlake.plans.rejections import (
    get_rejected_files,
    get_rejections_table,
    with_silver_rejections,
)
from tremorlake.queries.registry import all_queries
from tremorlake.session import build_session
from tremorlake.sources.database import Database
from tremorlake.streaming import landing
from tremorlake.streaming.runner import read_csv_stream

# Read credentials from the environment to keep them out of the process list.
CREDENTIAL_ENV_VARS = {
    "user": "TREMORLAKE_DB_USER",
    "password": "TREMORLAKE_DB_PASSWORD",
}

# Exit status of a --strict command that completed but rejected a file or delivery.
EXIT_SOME_REJECTED = 3

# How often the watch command checks for empty and hidden files, which the streaming source skips.
LISTING_INTERVAL_SECONDS = 600

_OPTIONS = {
    "--source": {
        "required": True,
        "help": "a CSV file, or a folder with one file per delivery",
    },
    "--bronze": {"required": True, "help": "the bronze Parquet folder"},
    "--places": {
        "required": True,
        "help": "the gazetteer, as Parquet with place_id, lat, lon and cc",
    },
    "--countries": {
        "required": True,
        "help": "the lookup, as Parquet with cc, country_name and continent_code",
    },
    "--silver-table": {"default": DEFAULT_NAMES.silver, "help": "default: %(default)s"},
    "--detail-table": {"default": DEFAULT_NAMES.detail, "help": "default: %(default)s"},
    "--stats-table": {"default": DEFAULT_NAMES.stats, "help": "default: %(default)s"},
    "--jdbc-url": {
        "help": "keep silver and gold in this database instead of Spark's warehouse"
    },
    "--strict": {
        "action": "store_true",
        "help": f"end with status {EXIT_SOME_REJECTED} if anything was rejected",
    },
    "--multiline": {"action": "store_true", "help": "let quoted fields span lines"},
    "--typed-extras": {
        "action": "store_true",
        "help": "give undeclared columns typed columns in bronze",
    },
    "--retain": {
        "type": int,
        "default": 0,
        "help": "how many earlier versions stay readable; default: none",
    },
    "--load-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the load's ingest_timestamp",
    },
    "--statuses": {
        "required": True,
        "help": "the folder that records how each file fared",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the stream keeps its progress",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--data": {"required": True, "help": "the folder with the input tables"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; otherwise its first rows are shown"
    },
    "statement": {
        "help": "a Spark SQL statement, or with --jdbc-url a SELECT in the database's dialect"
    },
    "table": {"help": "the name of the silver table or of a gold table"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
}
_LOOKUP_FLAGS = ("--places", "--countries")
_CSV_FLAGS = ("--source", "--bronze", "--multiline", "--typed-extras")
_FOLDER_FLAGS = ("--source", "--bronze", "--statuses", "--checkpoint")
_TABLE_FLAGS = ("--silver-table", "--detail-table", "--stats-table")


def _get_table_names(options: argparse.Namespace) -> TableNames:
    return TableNames(options.silver_table, options.detail_table, options.stats_table)


def _build_geocoder(spark: SparkSession, options: argparse.Namespace) -> Geocoder:
    return Geocoder.build(
        spark.read.parquet(options.places), spark.read.parquet(options.countries)
    )


def _build_publisher(spark: SparkSession, options: argparse.Namespace) -> Publisher:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Publisher(
        Database(spark, options.jdbc_url, credentials), _get_table_names(options)
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _get_csv_options(options: argparse.Namespace) -> bronze.CsvOptions:
    return bronze.CsvOptions(options.multiline, options.typed_extras)


def _cmd_bronze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Overwrite bronze with the delivered CSV files."""
    return get_rejected_files(
        bronze.load_bronze(
            spark, options.source, options.bronze, None, _get_csv_options(options)
        ).files
    )


def _cmd_silver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean, key and geocode bronze, and upsert it into silver."""
    geocoder = _build_geocoder(spark, options)
    if options.jdbc_url:
        deliveries = silver.standardize(spark.read.parquet(options.bronze))
        return (
            _build_publisher(spark, options).load_silver(deliveries, geocoder).rejected
        )
    return silver.load_silver(
        spark, options.bronze, options.silver_table, geocoder
    ).rejected


def _cmd_gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring both gold tables up to date with silver."""
    if options.jdbc_url:
        _build_publisher(spark, options).load_gold()
    else:
        layers.silver_table(spark, options.silver_table)
        gold.load_gold(spark, _get_table_names(options))


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run bronze, silver and gold in turn."""
    paths = (options.source, options.bronze)
    csv_options = _get_csv_options(options)
    if not options.jdbc_url:
        report = full_run.run_and_report(
            spark,
            *paths,
            _build_geocoder(spark, options),
            _get_table_names(options),
            csv_options,
        )
        return report.where("message IS NOT NULL")
    file_statuses = bronze.load_bronze(spark, *paths, None, csv_options).files
    silver_rejections = _cmd_silver(spark, options)
    _cmd_gold(spark, options)
    return get_rejected_files(with_silver_rejections(file_statuses, silver_rejections))


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge pending bronze deliveries into silver and gold, retaining the data needed to roll them back."""
    geocoder = _build_geocoder(spark, options)
    if options.jdbc_url:
        deliveries = silver.standardize(spark.read.parquet(options.bronze))
        return _build_publisher(spark, options).refresh(deliveries, geocoder).rejected
    return refresh.refresh(
        spark, options.bronze, geocoder, _get_table_names(options)
    ).rejected


def _cmd_withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back a load that refresh applied to silver and gold."""
    _write_or_show(
        rollback.roll_back_delivery(
            spark, options.load_time, _get_table_names(options)
        ),
        options,
    )


def _cmd_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream new files from a landing folder through all layers."""
    inputs = (
        read_csv_stream(spark, options.source),
        options.bronze,
        options.statuses,
        _build_geocoder(spark, options).stored(),
    )
    if options.jdbc_url:
        job = landing.carry_to_database(*inputs, _build_publisher(spark, options))
    else:
        job = landing.carry_to_gold(*inputs, _get_table_names(options))
    stream = job.start(options.checkpoint, options.every)
    terminated = False
    while not terminated:
        terminated = stream.awaitTermination(LISTING_INTERVAL_SECONDS)
        landing.reject_unread_files(spark, options.source, options.statuses)


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL over silver, gold and their auxiliary tables."""
    if options.jdbc_url:
        _write_or_show(
            _build_publisher(spark, options).database.query(options.statement), options
        )
    else:
        layers.get_all_tables(spark, _get_table_names(options))
        refresh.ledger_table(spark, _get_table_names(options))
        full_run.get_run_log_table(spark, options.silver_table)
        get_rejections_table(spark, options.silver_table)
        _write_or_show(spark.sql(options.statement), options)


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a table without its superseded rows, and print the folders that can then be expired."""
    tables = {
        table.name: table
        for table in layers.get_all_tables(spark, _get_table_names(options))
    }
    if options.table not in tables:
        raise ValueError(f"{options.table} is none of {', '.join(tables)}")
    for folder in maintenance.compact_table(tables[options.table], options.retain):
        print(folder)


def _cmd_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that silver and gold no longer use, so a storage lifecycle policy can expire them."""
    for table in layers.get_all_tables(spark, _get_table_names(options)):
        for folder in table.log.unused_folders(options.retain):
            print(folder)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named report or job on a folder of tables."""
    _write_or_show(all_queries()[options.name](spark, options.data), options)


# Handlers for commands that accept --strict return a DataFrame of their rejections.
_COMMANDS = {
    "run": (
        _cmd_run,
        *_CSV_FLAGS,
        *_LOOKUP_FLAGS,
        *_TABLE_FLAGS,
        "--jdbc-url",
        "--strict",
    ),
    "bronze": (_cmd_bronze, *_CSV_FLAGS, "--strict"),
    "silver": (
        _cmd_silver,
        "--bronze",
        *_LOOKUP_FLAGS,
        *_TABLE_FLAGS,
        "--jdbc-url",
        "--strict",
    ),
    "gold": (_cmd_gold, *_TABLE_FLAGS, "--jdbc-url"),
    "refresh": (
        _cmd_refresh,
        "--bronze",
        *_LOOKUP_FLAGS,
        *_TABLE_FLAGS,
        "--jdbc-url",
        "--strict",
    ),
    "withdraw": (_cmd_withdraw, "--load-time", *_TABLE_FLAGS, "--output"),
    "watch": (
        _cmd_watch,
        *_FOLDER_FLAGS,
        *_LOOKUP_FLAGS,
        *_TABLE_FLAGS,
        "--jdbc-url",
        "--every",
    ),
    "sql": (_cmd_sql, "statement", *_TABLE_FLAGS, "--jdbc-url", "--output"),
    "compact": (_cmd_compact, "table", *_TABLE_FLAGS, "--retain"),
    "superseded": (_cmd_superseded, *_TABLE_FLAGS, "--retain"),
    "query": (_cmd_query, "name", "--data", "--output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tremorlake", description="Load and analyse earthquake reports on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named reports and jobs.")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Exceptions propagate so that a scheduler detects the failure."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tremorlake").setLevel(logging.INFO)
    rejected = options.action(
        build_session(settings=dict(setting.split("=", 1) for setting in options.conf)),
        options,
    )
    return (
        EXIT_SOME_REJECTED
        if rejected is not None and options.strict and not rejected.isEmpty()
        else 0
    )
