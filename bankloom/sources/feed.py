"""Configuration and I/O for the change data capture (CDC) feed, backed by Parquet files or Kafka."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from bankloom.sources.folders import Folder, materialize
from bankloom.sources.tables import Table

# Captured source tables and their topics.
SOURCE_SCHEMA = "APPUSER"
CAPTURED_TABLES = (
    "CUSTOMERS",
    "ACCOUNTS",
    "TRANSACTIONS",
    "BRANCHES",
    "MERCHANTS",
    "DEVICES",
    "GEOS",
    "LOGINS",
    "SANCTIONS",
    "ALERTS",
)
TOPIC_PREFIX = "orcl"
TOPIC_PARTITIONS = 3
TOPICS = {table: f"{TOPIC_PREFIX}.{SOURCE_SCHEMA}.{table}" for table in CAPTURED_TABLES}
EXPECTED_TOPICS = tuple(TOPICS.values())

EVENT_SCHEMA = (
    "change_id bigint, op string, source struct<schema_name: string, table_name: string, ts_ms: bigint>, "
    "row_key string, row_before string, row_after string"
)
MESSAGE_SCHEMA = "topic string, partition_no int, offset_no bigint, sent_at timestamp_ntz, msg_key binary, msg_value binary"
PARTITION_KEY = ("topic", "partition_no")
KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FeedSettings:
    """The captured tables and topic naming for a feed."""

    prefix: str = TOPIC_PREFIX
    schema: str = SOURCE_SCHEMA
    tables: Sequence[str] = CAPTURED_TABLES
    partitions: int = TOPIC_PARTITIONS

    def topic(self, table: str) -> str:
        return f"{self.prefix}.{self.schema}.{table}"

    @property
    def topics(self) -> list[str]:
        return [self.topic(table) for table in self.tables]

    @property
    def quarantine_topic(self) -> str:
        """The dead-letter topic, which receives the full event as JSON when its row cannot be parsed."""
        return f"{self.prefix}.quarantine"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of their modification time.

    Each micro-batch is limited to ``files_per_batch`` files or, by default, one 128 MiB split per core.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * (128 << 20)
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream, picking up new ones as they appear."""
    if Folder(spark, path).is_file():
        # The file source only accepts a single file if it is given as a glob pattern.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def stream_appends(
    spark: SparkSession,
    table_path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows appended to a ``Table``. Retried writes can produce duplicates."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(table_path, recursiveFileLookup=True)
    )


def kafka_options(address: str) -> dict[str, str]:
    """Return the Kafka connector options for a ``kafka://host:port`` address."""
    return {"kafka.bootstrap.servers": address.removeprefix(KAFKA_SCHEME)}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to feed messages."""
    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS offset_no",
        "TIMESTAMP_NTZ '1970-01-01' + unix_millis(timestamp) * INTERVAL 1 MILLISECOND AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert feed messages to Kafka sink records."""
    return messages.selectExpr(
        "topic", "partition_no AS partition", "msg_key AS key", "msg_value AS value"
    )


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Batch-read all messages currently in a feed."""
    if source.startswith(KAFKA_SCHEME):
        return from_kafka(
            spark.read.format("kafka").load(
                subscribePattern=".*", **kafka_options(source)
            )
        )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(source)


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return a materialized snapshot of each partition's maximum offset, as ``position``."""
    return materialize(
        messages.groupBy(*PARTITION_KEY).agg(F.max("offset_no").alias("position"))
    )


def filter_after_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep the messages after their partition's ``position``. Partitions missing from ``offsets`` are kept in full."""
    is_new = col("position").isNull() | (col("offset_no") > col("position"))
    return (
        messages.join(offsets, list(PARTITION_KEY), "left")
        .filter(is_new)
        .drop("position")
    )


def subscribe_changes(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = EXPECTED_TOPICS,
    start: str = "earliest",
    files_per_batch: int | None = None,
    joined_at: Table | None = None,
) -> DataFrame:
    """Stream the messages of ``topics`` from Parquet files or from ``kafka://host:port``.

    ``start`` is ``earliest``, or ``latest`` to skip existing messages. For Parquet sources, pass a ``joined_at``
    table to persist the offsets that ``latest`` first resolved to, so they are reused after a restart.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be earliest or latest, not {start}")
    if source.startswith(KAFKA_SCHEME):
        reader = spark.readStream.format("kafka").options(**kafka_options(source))
        return from_kafka(
            reader.load(subscribe=",".join(topics), startingOffsets=start)
        )
    messages = stream_table(spark, source, MESSAGE_SCHEMA, files_per_batch).filter(
        col("topic").isin(*topics)
    )
    if start == "earliest":
        return messages
    if joined_at is None:
        return filter_after_offsets(messages, get_end_offsets(read_feed(spark, source)))
    if not joined_at.exists():
        joined_at.replace(get_end_offsets(read_feed(spark, source)))
    return filter_after_offsets(messages, joined_at.read())
