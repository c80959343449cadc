"""Jobs that publish the change feed, monitor it, and apply it to a table."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    localtimestamp,
    struct,
    to_json,
    when,
)

from bankloom.functions.times import HOUR, floor_time, add_seconds, seconds_between
from bankloom.operators.changes import filter_captured_tables, to_messages
from bankloom.operators.messages import (
    feed_liveness,
    is_change_message,
    select_expected_topics,
    summarize_topics,
)
from bankloom.plans.changes.feed_archive import latest_account_states
from bankloom.sources import feed
from bankloom.sources.folders import COMPRESSION_OPTIONS
from bankloom.sources.tables import TOMBSTONE_COLUMN
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming.runner import StreamJob, StreamRunner

# Each file of a file-based feed holds messages from one partition and spans at most this many offsets.
OFFSETS_PER_FILE = 2_000_000


def publish_messages(
    name: str,
    messages: DataFrame,
    streams: StreamRunner,
    sink: str,
    grouped: bool = False,
) -> StreamJob:
    """Write a message stream to a directory or to ``kafka://host:port``. The job's result reads the feed's topics.

    A directory sink is partitioned by topic and partition, is written exactly once, and can be subscribed to.
    Kafka delivery is at least once: a batch may be resent after a failure. Set ``grouped`` if the messages are
    already grouped by partition, to skip the shuffle for a directory sink.
    """

    def write_to_kafka(batch: DataFrame, _: int) -> None:
        sorted_batch = batch.repartition("msg_key").sortWithinPartitions("offset_no")
        feed.to_kafka(sorted_batch).write.format("kafka").options(
            **feed.kafka_options(sink)
        ).save()

    def read_published() -> DataFrame:
        return feed.read_feed(messages.sparkSession, sink).filter(
            col("topic").isin(streams.feed.topics)
        )

    if sink.startswith(feed.KAFKA_SCHEME):
        writer = messages.writeStream.foreachBatch(write_to_kafka)
    else:
        repartitioned = messages.repartition(
            *feed.PARTITION_KEY, expr(f"offset_no DIV {OFFSETS_PER_FILE}")
        )
        writer = (messages if grouped else repartitioned).writeStream.format("parquet")
        writer = writer.partitionBy(*feed.PARTITION_KEY).options(
            path=sink, **COMPRESSION_OPTIONS
        )
    return StreamJob([streams.start(name, writer)], read_published)


def publish_changes(events: DataFrame, streams: StreamRunner, sink: str) -> StreamJob:
    """Publish each captured change once as a flat JSON message. In a directory sink, its offset is the change id.

    Events with a malformed row are routed to the feed's quarantine topic, so one stream handles valid and invalid
    events.
    """
    settings = streams.feed
    captured = filter_captured_tables(
        events, settings.schema, settings.tables
    ).dropDuplicates(["change_id"])
    messages = to_messages(captured, settings.prefix, settings.partitions).select(
        when(col("msg_value").isNull(), settings.quarantine_topic)
        .otherwise(col("topic"))
        .alias("topic"),
        "partition_no",
        col("change_id").alias("offset_no"),
        localtimestamp().alias("sent_at"),
        col("msg_key").cast("binary"),
        coalesce("msg_value", to_json(struct(*events.columns)))
        .cast("binary")
        .alias("msg_value"),
    )
    return publish_messages("publish", messages, streams, sink)


def check_feed(
    spark: SparkSession,
    source: str,
    expected_topics: Sequence[str] = feed.EXPECTED_TOPICS,
    start: str = "earliest",
    wait_seconds: float = 0,
) -> DataFrame:
    """Read a feed from ``start`` to its end, and report the status and first message of each expected topic.

    ``check_passed`` is true if any expected topic has data. When starting from ``latest``, only messages that
    arrive within ``wait_seconds`` count. Offsets are not retained, so each check is independent.
    """
    streams = StreamRunner(Warehouse.temporary(spark))
    summary = summarize_topics(
        feed.subscribe_changes(spark, source, expected_topics, start)
    )
    if wait_seconds:
        streams.maintain("topic_summary", summary, ["topic"]).wait()
        time.sleep(wait_seconds)
    return feed_liveness(
        streams.maintain("topic_summary", summary, ["topic"]).result(), expected_topics
    )


def persist_messages(messages: DataFrame, streams: StreamRunner) -> StreamJob:
    """Append a subscription's messages to the output table ``messages`` exactly once."""
    table = streams.warehouse.output("messages")
    return StreamJob([streams.append("messages", messages, table)], table.read)


def keep_account_replica(messages: DataFrame, streams: StreamRunner) -> StreamJob:
    """Apply the feed's inserts, updates and deletes to a typed replica of the account table."""
    topic = streams.feed.topic("ACCOUNTS")
    states = latest_account_states(messages, topic)
    replica = streams.warehouse.keyed_output("account_replica", ["account_id"])
    replica.ensure(states.drop(TOMBSTONE_COLUMN).schema)
    account_messages = messages.filter(
        (col("topic") == topic) & col("msg_value").isNotNull()
    )
    quarantine = streams.warehouse.quarantine("account_messages")
    queries = [
        streams.upsert("account_replica", states, replica),
        streams.append(
            "unreadable_account_messages",
            account_messages.filter(~is_change_message()),
            quarantine,
        ),
    ]
    return StreamJob(queries, replica.read)


def watch_silences(messages: DataFrame, streams: StreamRunner) -> StreamJob:
    """Maintain a table of the gaps of more than an hour between messages on each expected topic.

    Such a gap cannot fit within one clock hour, so the only state needed is each hour's first and last timestamp.
    """
    hourly_bounds = (
        select_expected_topics(messages, streams.feed.topics)
        .groupBy("topic", floor_time("sent_at", HOUR).alias("hour"))
        .agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
    )
    table = streams.warehouse.output("feed_silences")
    table.ensure(
        "topic string, silent_from timestamp_ntz, silent_until timestamp_ntz, silent_seconds bigint"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        silent_from = lag("last").over(Window.partitionBy("topic").orderBy("hour"))
        gaps = batch.select(
            "topic",
            silent_from.alias("silent_from"),
            col("first").alias("silent_until"),
        )
        long_gaps = gaps.filter(col("silent_until") > add_seconds("silent_from", HOUR))
        table.replace(
            long_gaps.withColumn(
                "silent_seconds", seconds_between("silent_from", "silent_until")
            ),
            label,
        )

    return StreamJob(
        [
            streams.each_batch(
                "feed_silences", hourly_bounds, write_batch, table, mode="complete"
            )
        ],
        table.read,
    )
