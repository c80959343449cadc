"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bankloom.catalog import all_queries
from bankloom.entities import (
    ACCOUNTS,
    CUSTOMERS,
    ENTITIES,
    FILE_COLUMNS,
    SANCTIONS,
    Entity,
)
from bankloom.plans.bank import BankDataset
from bankloom.plans.cleaning.in_database import (
    clean_in_database,
    copy_to_database,
    land_files_in_database,
)
from bankloom.plans.cleaning.jobs import RejectedRowsError, clean_all, time_fallbacks
from bankloom.plans.loading.landing import land_all, land_and_clean
from bankloom.plans.loading.staging import refresh_all
from bankloom.plans.monitoring.screening import find_sanctioned_accounts
from bankloom.session import build_session
from bankloom.sources import feed
from bankloom.sources.database import Database
from bankloom.sources.delimited import read_manifest
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming import activity, change_feed
from bankloom.streaming.capture import ChangeCapturePublisher
from bankloom.streaming.loading import (
    maintain_parent_child_tables,
    maintain_typed_table,
    ingest_new_files,
)
from bankloom.streaming.runner import StreamJob, StreamRunner

EXIT_ROWS_REJECTED = 1
EXIT_FEED_EMPTY = 2


def _start_payment_login_join(messages: DataFrame, streams: StreamRunner) -> StreamJob:
    return activity.join_payments_with_logins(
        messages, streams.warehouse.typed(ACCOUNTS).read(), streams
    )


def _start_payment_screening(messages: DataFrame, streams: StreamRunner) -> StreamJob:
    screening_dfs = BankDataset(
        messages.sparkSession, streams.warehouse.root
    ).for_joining(ACCOUNTS, CUSTOMERS, SANCTIONS)
    return activity.screen_payments(
        messages, materialize(find_sanctioned_accounts(*screening_dfs)), streams
    )


FEED_JOBS = {
    "account-replica": change_feed.keep_account_replica,
    "silences": change_feed.watch_silences,
    "hourly-totals": activity.keep_hourly_totals,
    "velocity": activity.watch_velocity,
    "login-sessions": activity.keep_login_sessions,
    "payments-after-login": _start_payment_login_join,
    "screen-payments": _start_payment_screening,
}


def _show_quarantine(warehouse: Warehouse, name: str) -> None:
    counts_df = warehouse.quarantine(name).read().groupBy("entity", "problem").count()
    counts_df.withColumnRenamed("count", "quarantined_lines").show(100)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append delimited files to the raw tables."""
    manifest = dict(args.files)
    warehouse = Warehouse(spark, args.warehouse)
    if args.in_database:
        lines_df = read_manifest(spark, manifest, multi_line=args.multi_line)
        entities = [ENTITIES[name] for name in manifest]
        land_files_in_database(
            lines_df, entities, Database.from_environment(spark), warehouse
        )
    else:
        land_all(spark, manifest, args.warehouse, multi_line=args.multi_line).show()
    _show_quarantine(warehouse, "landing")


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the staging tables with full exports."""
    refresh_all(
        spark, dict(args.files), args.warehouse, multi_line=args.multi_line
    ).show()
    _show_quarantine(Warehouse(spark, args.warehouse), "staging")


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw tables into the typed tables and count unparseable dates and timestamps."""
    warehouse = Warehouse(spark, args.warehouse)
    formats = args.time_format
    entities = [
        entity.with_time_formats(formats)
        for name, entity in ENTITIES.items()
        if name in args.entities
    ]
    if args.in_database:
        database = Database.from_environment(spark)
        tables = {
            entity: clean_in_database(entity, database, args.strict, warehouse)
            for entity in entities
        }
    else:
        raw_dir = args.raw or args.warehouse
        clean_all(
            spark,
            raw_dir,
            args.warehouse,
            args.strict,
            args.run_id,
            args.entities,
            formats,
        ).show()
        tables = {entity: warehouse.typed(entity).read() for entity in entities}
    if any(entity.time_column for entity in entities):
        time_fallbacks(tables).show()


def _run_daily_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files and merge only the affected keys into the typed tables."""
    manifest = dict(args.files)
    warehouse = Warehouse(spark, args.warehouse)
    for name, entity in ENTITIES.items():
        if name in manifest:
            lines_df = read_manifest(
                spark, {name: manifest[name]}, multi_line=args.multi_line
            )
            merged_df = land_and_clean(
                lines_df, entity.with_time_formats(args.time_format), warehouse
            )
            merged_df.groupBy("action").count().toDF("action", name).show()
    _show_quarantine(warehouse, "landing")


def _run_jdbc_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the staging and typed tables to the database at BANKLOOM_JDBC_URL."""
    copy_to_database(Warehouse(spark, args.warehouse), Database.from_environment(spark))


def _build_feed_settings(args: argparse.Namespace) -> feed.FeedSettings:
    return (
        feed.FeedSettings(args.prefix, args.schema, args.tables)
        if "prefix" in args
        else feed.FeedSettings()
    )


def _build_streams(spark: SparkSession, args: argparse.Namespace) -> StreamRunner:
    return StreamRunner(
        Warehouse(spark, args.warehouse), args.every, _build_feed_settings(args)
    )


def _run_file_watcher(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a directory and ingest an entity's new or overwritten files."""
    ingest_new_files(
        args.inbox,
        ENTITIES[args.entity],
        _build_streams(spark, args),
        multi_line=args.multi_line,
    ).wait()


def _run_streaming_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a typed table and its parent table as raw rows arrive."""
    streams = _build_streams(spark, args)
    entity = ENTITIES[args.entity]

    def read_raw_stream(source_entity: Entity) -> DataFrame:
        if args.raw:
            return feed.stream_table(
                spark,
                f"{args.raw}/raw_{source_entity.name}.parquet",
                source_entity.raw_schema,
            )
        streams.warehouse.raw(source_entity).ensure(source_entity.raw_schema)
        return feed.stream_appends(
            spark, streams.warehouse.raw(source_entity).path, source_entity.raw_schema
        )

    if entity.parent:
        maintain_parent_child_tables(
            read_raw_stream(ENTITIES[entity.parent]),
            read_raw_stream(entity),
            entity,
            streams,
        ).wait()
    else:
        maintain_typed_table(read_raw_stream(entity), entity, streams).wait()


def _run_change_capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a snapshot of the typed tables on the first run and incremental changes on later runs."""
    ChangeCapturePublisher(
        Warehouse(spark, args.warehouse),
        args.feed,
        _build_feed_settings(args),
        args.name,
    ).publish()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish externally captured change events as messages."""
    events_df = feed.stream_table(spark, args.events, feed.EVENT_SCHEMA)
    change_feed.publish_changes(
        events_df, _build_streams(spark, args), args.feed
    ).wait()


def _run_feed_consumer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the change feed to keep a table up to date."""
    streams = _build_streams(spark, args)
    start_position = streams.warehouse.output(f"{args.job}_start")
    messages = feed.subscribe_changes(
        spark, args.feed, streams.feed.topics, args.start, joined_at=start_position
    )
    FEED_JOBS[args.job](messages, streams).wait()


def _run_feed_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report on the expected topics; exit with status 2 if none has data."""
    topics = args.topics or _build_feed_settings(args).topics
    report_df = change_feed.check_feed(spark, args.feed, topics, args.start, args.wait)
    report_df.show(len(topics), truncate=False, vertical=True)
    return 0 if report_df.first().check_passed else EXIT_FEED_EMPTY


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query against a warehouse or a directory of Parquet tables."""
    query = all_queries()[args.name]
    options = {"out": args.out} if "out" in inspect.signature(query).parameters else {}
    result_df = query(spark, args.data, **options)
    (
        Warehouse(spark, args.out).save(args.name, result_df) if args.out else result_df
    ).show()


def _parse_manifest_entry(entities: Collection[str], text: str) -> tuple[str, str]:
    entity, _, path = text.partition("=")
    if entity not in entities or not path:
        raise argparse.ArgumentTypeError(
            f"expected ENTITY=PATH with one of {', '.join(entities)}"
        )
    return entity, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bankloom", description="Land, clean, publish and monitor bank data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, writes: bool = True, streams: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if writes:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder that holds the tables"
            )
        if streams:
            subparser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
        return subparser

    def add_feed_command(
        name: str, handler: Callable, *leading_args: tuple[str, dict], **flags: bool
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, **flags)
        for argument, options in leading_args:
            subparser.add_argument(argument, **options)
        subparser.add_argument(
            "feed", help="a folder of messages, or kafka://host:port"
        )
        subparser.add_argument(
            "--prefix",
            default=feed.TOPIC_PREFIX,
            help="topics are named PREFIX.SCHEMA.TABLE",
        )
        subparser.add_argument("--schema", default=feed.SOURCE_SCHEMA)
        subparser.add_argument("--tables", nargs="+", default=feed.CAPTURED_TABLES)
        return subparser

    land = add_command("land", _run_ingest)
    daily = add_command("daily", _run_daily_load)
    refresh = add_command("refresh", _run_refresh)
    for load_parser, entities in (
        (land, ENTITIES),
        (daily, ENTITIES),
        (refresh, FILE_COLUMNS),
    ):
        load_parser.add_argument(
            "files",
            nargs="+",
            type=partial(_parse_manifest_entry, entities),
            metavar="ENTITY=PATH",
        )

    clean = add_command("clean", _run_clean)
    clean.add_argument(
        "--entities", nargs="+", choices=ENTITIES, default=list(ENTITIES)
    )
    clean.add_argument(
        "--strict", action="store_true", help="stop at the first rejected row"
    )
    clean.add_argument(
        "--run-id",
        default="",
        help="skip the tables that a stopped run with this id finished",
    )

    add_command("to-database", _run_jdbc_export)

    watch = add_command("watch", _run_file_watcher, streams=True)
    keep_clean = add_command("keep-clean", _run_streaming_clean, streams=True)
    for stream_parser in (watch, keep_clean):
        stream_parser.add_argument("entity", choices=ENTITIES)
    watch.add_argument("inbox", help="the folder to watch")

    for load_parser in (land, daily, refresh, watch):
        load_parser.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
    for job_parser in (land, clean):
        job_parser.add_argument(
            "--in-database",
            action="store_true",
            help="use the tables of BANKLOOM_JDBC_URL",
        )
    for job_parser in (clean, keep_clean):
        job_parser.add_argument(
            "--raw", help="where the raw tables are, if not in the warehouse"
        )
    for job_parser in (clean, daily):
        job_parser.add_argument(
            "--time-format",
            action="append",
            default=[],
            help="a further pattern, like 'M/d/yy h:mm a'",
        )

    capture = add_feed_command("capture", _run_change_capture)
    capture.add_argument(
        "--name", default="feed", help="tells apart several feeds of one warehouse"
    )
    add_feed_command(
        "publish",
        _publish,
        ("events", {"help": "Parquet files of captured change events"}),
        streams=True,
    )
    follow = add_feed_command(
        "follow", _run_feed_consumer, ("job", {"choices": FEED_JOBS}), streams=True
    )
    check = add_feed_command("check-feed", _run_feed_check, writes=False)
    check.add_argument(
        "--topics", nargs="+", help="the expected topics, if not those of the tables"
    )
    check.add_argument(
        "--wait", type=float, default=0, help="seconds to allow for new messages"
    )
    for consumer_parser in (follow, check):
        consumer_parser.add_argument(
            "--start", choices=["earliest", "latest"], default="earliest"
        )

    query = add_command("query", _run_query, writes=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see 'bankloom list'"
    )
    query.add_argument("--data", required=True, help="the folder to read")
    query.add_argument("--out", help="a warehouse to store the result in")

    subparsers.add_parser("list", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        return args.run(build_session(), args) or 0
    except RejectedRowsError as error:
        print(error, file=sys.stderr)
        return EXIT_ROWS_REJECTED
