"""Decoding and health checks for a table or stream of messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, struct, when
from pyspark.sql.types import LongType, StructType

from bankloom.functions.json_values import (
    json_field,
    json_type,
    parse_json,
    parse_object,
)
from bankloom.functions.text import decode_lossy
from bankloom.operators.changes import OPS, image_columns
from bankloom.operators.columns import compute_once, literal_values
from bankloom.operators.dedupe import first_row_by_key
from bankloom.operators.ordered import row_number, with_window_columns

MESSAGE_ORDER_COLUMNS = ("sent_at", "partition_no", "offset_no")


def message_text(data: Column | str) -> Column:
    """Decode a message key or value to a string, dropping invalid bytes. Empty input returns null."""
    return when(octet_length(data) > 0, decode_lossy(data))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value, classify the value and extract the op. Never fails on malformed bytes."""
    parsed = compute_once(messages, value=parse_json("msg_value"))
    value_kind = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "empty")
        .when(col("value").isNull(), "text")
        .when(json_type("value") == "object", "object")
        .otherwise("other_json")
    )
    return parsed.select(
        "topic",
        "partition_no",
        "offset_no",
        message_text("msg_key").alias("key_text"),
        message_text("msg_value").alias("value_text"),
        value_kind.alias("value_kind"),
        json_field("value", "__op").alias("op"),
    )


def is_change_message() -> Column:
    """Return whether a message's value is a JSON object with a known op."""
    return coalesce(
        json_field(parse_object("msg_value"), "__op").isin(*OPS), lit(False)
    )


def read_changes(messages: DataFrame, schema: StructType = StructType()) -> DataFrame:
    """Parse change messages into ``op``, ``source_ts_ms`` and the columns of ``schema``, without cleaning them.

    Each column is read from the JSON field with its upper-case name, and is null on a type mismatch.
    """
    changes = compute_once(
        compute_once(messages, image=parse_object("msg_value")),
        op=json_field("image", "__op"),
        source_ts_ms=json_field("image", "__source_ts_ms", LongType()),
        **image_columns("image", schema),
    )
    return changes.filter(col("op").isin(*OPS)).drop("image")


def list_topics(messages: DataFrame) -> DataFrame:
    """Return the distinct topics that have messages, sorted by name."""
    return messages.select("topic").distinct().orderBy("topic")


def missing_topics(expected: Sequence[str], topics: DataFrame) -> DataFrame:
    """Return the expected topics that are missing from ``topics``."""
    return literal_values(topics.sparkSession, "topic", expected).join(
        topics, "topic", "left_anti"
    )


def select_expected_topics(messages: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Keep only messages from the expected topics. Uses a filter rather than a join to allow predicate pushdown."""
    return messages.filter(col("topic").isin(*expected))


def sample_per_topic(messages: DataFrame, n: int = 1) -> DataFrame:
    """Return the first ``n`` messages of each topic, regardless of their values."""
    if n == 1:
        return first_row_by_key(messages, ["topic"], MESSAGE_ORDER_COLUMNS)
    numbered = with_window_columns(
        messages, ["topic"], MESSAGE_ORDER_COLUMNS, place=row_number()
    )
    return numbered.filter(col("place") <= n).drop("place")


def summarize_topics(messages: DataFrame) -> DataFrame:
    """Return each topic's ``message_count`` and its first message as a ``sample`` struct, in batch or streaming."""
    first_message = F.min(struct(*MESSAGE_ORDER_COLUMNS, "msg_key", "msg_value"))
    return messages.groupBy("topic").agg(
        count("*").alias("message_count"), first_message.alias("sample")
    )


def feed_liveness(summary: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return one row per expected topic from ``summarize_topics``. The check passes if any of them has a message."""
    active_topics = select_expected_topics(summary, expected)
    return (
        literal_values(summary.sparkSession, "topic", expected)
        .join(active_topics, "topic", "left")
        .select(
            "topic",
            col("message_count").isNotNull().alias("present"),
            coalesce("message_count", lit(0)).alias("message_count"),
            col("sample.partition_no").alias("sample_partition"),
            col("sample.offset_no").alias("sample_offset"),
            message_text("sample.msg_key").alias("sample_key"),
            message_text("sample.msg_value").alias("sample_value"),
            lit(not active_topics.isEmpty()).alias("check_passed"),
        )
    )
