"""Entry points that run the streaming jobs to completion on a dataset's change events or feed messages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    get_json_object,
    json_tuple,
    map_values,
)

from bankloom.entities import ACCOUNTS, CUSTOMERS, ENTITIES, SANCTIONS, Entity
from bankloom.functions.times import time_literal
from bankloom.operators.changes import METADATA_COLUMNS
from bankloom.plans.bank import BankDataset
from bankloom.plans.changes.queries import THIRD_QUARTER_START, midnight_millis
from bankloom.plans.cleaning.jobs import run_in_dependency_order
from bankloom.plans.cleaning.queries import SECOND_QUARTER_START, split_loads
from bankloom.plans.cleaning.rows import typed_rows
from bankloom.plans.monitoring.screening import find_sanctioned_accounts
from bankloom.sources import feed
from bankloom.sources.dataset import Dataset
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming import activity, change_feed
from bankloom.streaming.capture import ChangeCapturePublisher
from bankloom.streaming.runner import StreamRunner


def _subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.subscribe_changes(spark, Dataset(spark, data_dir).path("feed_messages"))


def _create_stream_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(Warehouse.temporary(spark))


def publish_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the captured changes as flat JSON messages, one topic per table, and return the published messages."""
    events = feed.stream_table(
        spark, Dataset(spark, data_dir).path("change_events"), feed.EVENT_SCHEMA
    )
    streams = _create_stream_runner(spark)
    messages = change_feed.publish_changes(
        events, streams, f"{streams.warehouse.root}/feed"
    ).result()
    value = col("msg_value").cast("string")
    return messages.select(
        col("offset_no").alias("change_id"),
        "topic",
        col("msg_key").cast("string"),
        json_tuple(value, *METADATA_COLUMNS).alias(
            "op", "table_name", "source_ts_ms", "deleted"
        ),
        value,
    ).withColumn("source_ts_ms", col("source_ts_ms").cast("bigint"))


def build_two_quarter_feed(dataset: Dataset, entities: Collection[Entity]) -> DataFrame:
    """Capture the typed tables at the end of Q1 and Q2, and return the messages a subscriber receives."""
    streams = _create_stream_runner(dataset.spark)
    warehouse = streams.warehouse
    sink = f"{streams.warehouse.root}/feed"
    for capture_date in (SECOND_QUARTER_START, THIRD_QUARTER_START):

        def rebuild(
            entity: Entity,
            is_first_quarter: bool = capture_date == SECOND_QUARTER_START,
        ) -> None:
            raw = (
                split_loads(dataset.raw(entity), SECOND_QUARTER_START)[0]
                if is_first_quarter
                else dataset.raw(entity)
            )
            parents = (
                warehouse.typed(ENTITIES[entity.parent]).read()
                if entity.parent
                else None
            )
            warehouse.typed(entity).replace(typed_rows(raw, entity, parents))

        run_in_dependency_order(dataset.spark, rebuild, entities)
        ChangeCapturePublisher(warehouse, sink).publish(midnight_millis(capture_date))
    return change_feed.persist_messages(
        feed.subscribe_changes(dataset.spark, sink), streams
    ).result()


def warehouse_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot all typed tables into topics, publish their later changes, and return the consumed messages."""
    key = col("msg_key").cast("string")
    value = col("msg_value").cast("string")
    return build_two_quarter_feed(Dataset(spark, data_dir), ENTITIES.values()).select(
        "topic",
        map_values(from_json(key, "map<string, string>"))[0].alias("business_key"),
        get_json_object(value, "$.__op").alias("op"),
        get_json_object(value, "$.__source_ts_ms").cast("bigint").alias("source_ts_ms"),
        "partition_no",
        "offset_no",
        key,
        value,
    )


def check_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected topic exists and has data, along with its first message."""
    return change_feed.check_feed(spark, Dataset(spark, data_dir).path("feed_messages"))


def subscribe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message on the expected topics, consumed from the earliest offset."""
    return change_feed.persist_messages(
        _subscribe(spark, data_dir), _create_stream_runner(spark)
    ).result()


def tail_feed_from_latest(
    spark: SparkSession, data_dir: str, started_at: str = "2024-06-01"
) -> DataFrame:
    """Return the messages received by a subscriber that starts at ``started_at`` and skips the backlog."""
    backlog = (
        Dataset(spark, data_dir)
        .feed_messages()
        .filter(col("sent_at") < time_literal(started_at))
    )
    messages = feed.filter_after_offsets(
        _subscribe(spark, data_dir), feed.get_end_offsets(backlog)
    )
    return change_feed.persist_messages(messages, _create_stream_runner(spark)).result()


def stream_account_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed replica of the account table from the change feed, applying deletes as well."""
    return change_feed.keep_account_replica(
        _subscribe(spark, data_dir), _create_stream_runner(spark)
    ).result()


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps of more than an hour between messages on each topic."""
    return change_feed.watch_silences(
        _subscribe(spark, data_dir), _create_stream_runner(spark)
    ).result()


def stream_hourly_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts and amounts of new transactions per channel."""
    return activity.keep_hourly_totals(
        _subscribe(spark, data_dir), _create_stream_runner(spark)
    ).result()


def stream_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with five or more transactions in a ten-minute window."""
    return activity.watch_velocity(
        _subscribe(spark, data_dir), _create_stream_runner(spark)
    ).result()


def stream_login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's logins into sessions."""
    return activity.keep_login_sessions(
        _subscribe(spark, data_dir), _create_stream_runner(spark)
    ).result()


def stream_payments_after_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join remote payments to the payer's successful logins in the preceding 15 minutes."""
    accounts = BankDataset(spark, data_dir).stored(ACCOUNTS)
    return activity.join_payments_with_logins(
        _subscribe(spark, data_dir), accounts, _create_stream_runner(spark)
    ).result()


def stream_screen_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new transactions that involve an account of a sanctioned customer."""
    sanctioned_accounts = materialize(
        find_sanctioned_accounts(
            *BankDataset(spark, data_dir).for_joining(ACCOUNTS, CUSTOMERS, SANCTIONS)
        )
    )
    return activity.screen_payments(
        _subscribe(spark, data_dir), sanctioned_accounts, _create_stream_runner(spark)
    ).result()
