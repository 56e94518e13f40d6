"""CLI with one subcommand per job, intended to be run by a scheduler. A failed job exits non-zero."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from viewtrail import schemas
from viewtrail.plans import (
    dashboard,
    erasure,
    history,
    incremental,
    loading,
    nightly,
    publishing,
)
from viewtrail.queries import catalogue
from viewtrail.rules import DEFAULT_RULES, Rules
from viewtrail.session import build_session
from viewtrail.sources import landing
from viewtrail.sources.lake import Lake
from viewtrail.sources.warehouse import FolderWarehouse, JdbcWarehouse, Warehouse
from viewtrail.streaming import counters, ingest, matching, sessions

PASSWORD_VARIABLE = "VIEWTRAIL_DB_PASSWORD"

_LIVE_TABLES = {
    "hourly-usage": counters.HourlyUsage,
    "user-totals": lambda spark, path, rules: counters.UserTotals(spark, path),
    "trending-items": lambda spark, path, rules: counters.TrendingItems(spark, path),
    "distinct-events": lambda spark, path, rules: matching.DistinctEvents(spark, path),
    "failed-starts": lambda spark, path, rules: matching.FailedStarts(spark, path),
    "paired-sessions": lambda spark, path, rules: sessions.PairedSessions(spark, path),
    "visits": sessions.Visits,
}


def _read_rules(path: str) -> Rules:
    return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))


_ARGUMENTS = {
    "--landing": {
        "required": True,
        "help": "folder with the raw log files and the subscriber export",
    },
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--warehouse": {"required": True, "help": "a folder, or a jdbc: address"},
    "--jdbc-class": {
        "help": "JDBC class to connect with, if the address does not imply it"
    },
    "--jdbc-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "for Spark's JDBC source",
    },
    "--db-user": {
        "help": f"database user; the password is read from {PASSWORD_VARIABLE}"
    },
    "--table": {"required": True, "help": "folder of the table that the job maintains"},
    "--exports": {
        "required": True,
        "help": "Parquet archive of dated subscriber exports",
    },
    "--days": {
        "type": int,
        "default": erasure.RETENTION_DAYS,
        "help": "days for which an unlisted address is kept",
    },
    "--staging": {
        "help": "lasting folder outside the lake for working copies; by default <lake>-erasure"
    },
    "--delivery": {"required": True, "help": "name of this delivery, such as its date"},
    "--rules": {
        "type": _read_rules,
        "default": DEFAULT_RULES,
        "help": "JSON file that overrides business rules",
    },
    "--every": {
        "help": 'keep running at this interval, such as "1 minute"; by default catch up and stop'
    },
    "--batch-bytes": {
        "type": int,
        "default": landing.MAX_BATCH_BYTES,
        "help": "most input that one micro-batch takes",
    },
    "--enrich": {
        "action": "store_true",
        "help": "also feed the enriched dataset, from the lake's users",
    },
    "--tables": {"required": True, "help": "folder of Parquet input tables"},
    "--output": {
        "help": "new folder for the result as Parquet; by default its first rows are printed"
    },
    "live_table": {"choices": _LIVE_TABLES},
    "query": {
        "choices": sorted(catalogue()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}
_WAREHOUSE = ("--warehouse", "--jdbc-class", "--jdbc-option", "--db-user")

Command = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@_command("--landing", "--lake")
def build_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the lake's three datasets with the content of a landing folder."""
    loading.build_lake(args.landing, Lake(spark, args.lake))


@_command("--lake", *_WAREHOUSE, "--rules")
def publish_behavior(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the nine behaviour tables."""
    publishing.publish_behavior(
        Lake(spark, args.lake), _warehouse(spark, args), args.rules
    )


@_command("--lake", *_WAREHOUSE, "--rules")
def publish_usage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the six usage tables."""
    publishing.publish_usage(
        Lake(spark, args.lake), _warehouse(spark, args), args.rules
    )


@_command(*_WAREHOUSE)
def create_summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the dashboard summaries and print event counts by hour and service."""
    dashboard.initialize_summaries(_warehouse(spark, args)).show(200)


@_command(*_WAREHOUSE)
def refresh_summaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dashboard summaries from the published tables."""
    dashboard.refresh_summaries(_warehouse(spark, args))


@_command("--landing", "--lake", *_WAREHOUSE, "--rules")
def nightly_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline from raw files to summaries, or resume an interrupted run."""
    nightly.nightly_run(
        args.landing, Lake(spark, args.lake), _warehouse(spark, args), args.rules
    )


@_command("--landing", "--lake")
def merge_resent_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery into the log, skipping events that already exist."""
    loading.merge_resent_events(
        landing.scan_log_files(spark, args.landing), Lake(spark, args.lake)
    )


@_command("--landing", "--lake")
def quarantine_log_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a delivery into accepted events and rejected records."""
    loading.quarantine_log_records(
        landing.scan_numbered_log_files(spark, args.landing), Lake(spark, args.lake)
    )


@_command("--landing", "--lake", "--table")
def upsert_registry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the latest subscriber export into the registry."""
    registry = incremental.Registry(Lake(spark, args.lake), args.table)
    registry.initialize()
    registry.upsert(landing.scan_registry_lines(spark, args.landing))


@_command("--exports", "--lake", "--table")
def update_registry_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new exports to the registry history and enrich the log with point-in-time subscriber attributes."""
    registry = history.RegistryHistory(spark, args.table)
    registry.update(
        spark.read.schema(schemas.REGISTRY_EXPORTS_SCHEMA).parquet(args.exports)
    )
    registry.enrich(Lake(spark, args.lake).log())


@_command("--exports", "--lake", "--days", "--staging")
def erase_former_subscribers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the lake's three datasets, removing subscribers absent from the exports past the retention period."""
    exports_df = spark.read.schema(schemas.REGISTRY_EXPORTS_SCHEMA).parquet(
        args.exports
    )
    for path in erasure.erase_former_subscribers(
        Lake(spark, args.lake), exports_df, args.days, args.staging
    ):
        print(
            f"A stopped run left this copy, which is no longer needed and should be removed: {path}"
        )


@_command("--landing", "--lake", "--table", "--delivery", "--rules")
def restate_daily_usage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the daily usage table from a delivery."""
    daily_usage = incremental.DailyUsage(Lake(spark, args.lake), args.table, args.rules)
    daily_usage.initialize()
    daily_usage.restate(landing.scan_log_files(spark, args.landing), args.delivery)


@_command("--landing", "--lake", "--table", "--delivery", "--rules")
def upsert_behavior_segments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the feature and segment table from a delivery."""
    segments = incremental.BehaviorSegments(
        Lake(spark, args.lake), args.table, args.rules
    )
    segments.initialize()
    segments.upsert(landing.scan_log_files(spark, args.landing), args.delivery)


@_command("--landing", "--lake", "--enrich", "--every", "--batch-bytes")
def ingest_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load newly landed log files into the lake, each exactly once."""
    lake = Lake(spark, args.lake)
    read_options = {"maxBytesPerTrigger": args.batch_bytes}
    users_df = lake.users() if args.enrich else None
    if args.every is None:
        ingest.ingest_new_log_files(args.landing, lake, users_df, **read_options)
        return
    ingest.start_log_ingest(args.landing, lake, args.every, **read_options)
    if users_df is not None:
        ingest.start_enrichment(lake, users_df, args.every)
    spark.streams.awaitAnyTermination()


@_command("live_table", "--lake", "--table", "--every", "--batch-bytes", "--rules")
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table by streaming from the lake's log."""
    table = _LIVE_TABLES[args.live_table](spark, args.table, args.rules)
    table.follow(
        Lake(spark, args.lake), args.every, maxBytesPerTrigger=args.batch_bytes
    ).awaitTermination()


@_command("query", "--tables", "--output")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    result_df = catalogue()[args.query](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if not args.warehouse.startswith("jdbc:"):
        return FolderWarehouse(spark, args.warehouse)
    password = os.environ.get(PASSWORD_VARIABLE)
    options = dict(pair.split("=", 1) for pair in args.jdbc_option)
    return JdbcWarehouse(
        spark, args.warehouse, args.jdbc_class, args.db_user, password, options=options
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="viewtrail", description="Analytics jobs for set-top box logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("viewtrail").setLevel(logging.INFO)
    args.run(build_session(), args)
