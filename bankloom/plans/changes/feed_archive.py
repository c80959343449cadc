"""Maintenance and data quality checks for the archived message feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    inline,
    lit,
    map_entries,
    octet_length,
    struct,
    when,
)

from bankloom.entities import ACCOUNTS
from bankloom.functions.json_values import json_type, object_fields
from bankloom.functions.text import normalize_code
from bankloom.operators.changes import DELETE
from bankloom.operators.columns import compute_once
from bankloom.operators.dedupe import last_row_by_key
from bankloom.operators.merge import join_versions
from bankloom.operators.messages import read_changes
from bankloom.operators.ordered import (
    key_total,
    lag_value,
    row_number,
    with_window_columns,
)
from bankloom.sources.feed import EXPECTED_TOPICS, PARTITION_KEY, TOPICS
from bankloom.sources.folders import materialize
from bankloom.sources.tables import TOMBSTONE_COLUMN


def describe_partitions(
    messages_df: DataFrame, expected_topics: Sequence[str] = EXPECTED_TOPICS
) -> DataFrame:
    """Return the offset range and size of each partition, with topics ranked by name."""
    metrics = {
        "message_count": count("*"),
        "first_offset": F.min("offset_no"),
        "last_offset": F.max("offset_no"),
        "last_sent_at": F.max("sent_at"),
        "value_bytes": coalesce(F.sum(octet_length("msg_value")), lit(0)),
    }
    partitions_df = materialize(
        messages_df.groupBy(*PARTITION_KEY).agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    topic_ranks_df = with_window_columns(
        partitions_df.select("topic").distinct(), [], ["topic"], topic_rank=row_number()
    )
    return partitions_df.join(topic_ranks_df, "topic").select(
        *PARTITION_KEY,
        col("topic_rank").cast("int"),
        col("topic").isin(*expected_topics).alias("expected"),
        *metrics,
    )


def compact(messages_df: DataFrame) -> DataFrame:
    """Return the latest message per key and partition, unless it is a tombstone, with the count it ``replaced``."""
    latest_df = (
        messages_df.filter(octet_length("msg_key") > 0)
        .groupBy("msg_key", *PARTITION_KEY)
        .agg(
            F.max(struct("offset_no", "sent_at", "msg_value")).alias("last"),
            (count("*") - 1).alias("replaced"),
        )
    )
    compacted_df = latest_df.select(
        *PARTITION_KEY,
        "last.offset_no",
        "last.sent_at",
        "msg_key",
        "last.msg_value",
        "replaced",
    )
    return compacted_df.dropna(subset="msg_value")


def find_offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, counting from 0, with the send times of the adjacent messages."""
    offsets_df = messages_df.select(*PARTITION_KEY, "offset_no", "sent_at").filter(
        col("offset_no") >= 0
    )
    lagged_df = with_window_columns(
        offsets_df,
        PARTITION_KEY,
        ["offset_no"],
        below=lag_value(struct("offset_no", "sent_at")),
    )
    gap_start = coalesce(col("below.offset_no") + 1, lit(0))
    return lagged_df.filter(col("offset_no") > gap_start).select(
        *PARTITION_KEY,
        gap_start.alias("gap_start"),
        (col("offset_no") - 1).alias("gap_end"),
        (col("offset_no") - gap_start).alias("missing_count"),
        col("below.sent_at").alias("sent_before"),
        col("sent_at").alias("sent_after"),
    )


def profile_json_fields(messages_df: DataFrame) -> DataFrame:
    """Return the frequency and the first and last send times of each field and JSON type, per topic."""
    parsed_df = compute_once(messages_df, fields=object_fields("msg_value"))
    # Append a null entry to every object so that a single pass counts both fields and objects.
    entries_df = parsed_df.select(
        "topic", "sent_at", inline(array_append(map_entries("fields"), None))
    )
    counts_df = entries_df.groupBy(
        "topic", col("key").alias("field_name"), json_type("value").alias("json_type")
    ).agg(
        count("*").alias("message_count"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    object_count = key_total(when(col("field_name").isNull(), col("message_count")))
    totals_df = with_window_columns(
        materialize(counts_df), ["topic"], ["field_name"], objects=object_count
    ).dropna()
    return totals_df.withColumn(
        "topic_share", col("message_count") / col("objects")
    ).drop("objects")


def latest_account_states(
    messages_df: DataFrame, topic: str = TOPICS["ACCOUNTS"]
) -> DataFrame:
    """Return the latest state of each account, with ``TOMBSTONE_COLUMN`` set if its latest change is a delete.

    Changes are ordered by source time, so a redelivered old change cannot overwrite a newer one. Works in batch and streaming.
    """
    schema = ACCOUNTS.schema.add("tier", "string")
    order_by = ["source_ts_ms", "partition_no", "offset_no"]
    changes_df = read_changes(messages_df.filter(col("topic") == topic), schema)
    states_df = changes_df.dropna(subset=["account_id", "source_ts_ms"]).select(
        *schema.names, *order_by, (col("op") == DELETE).alias(TOMBSTONE_COLUMN)
    )
    return last_row_by_key(states_df, ["account_id"], order_by).drop(
        "partition_no", "offset_no"
    )


def reconcile_accounts(messages_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Compare the feed with the typed table, classifying each account as the same, different, or in only one source."""
    compare_cols = [
        "account_id",
        "customer_id",
        "balance",
        normalize_code("status").alias("status"),
    ]
    replica_df = latest_account_states(messages_df).filter(~col(TOMBSTONE_COLUMN))
    feed_row = col("row_before")
    batch_row = col("row_after")
    match_status = (
        when(batch_row.isNull(), "feed_only")
        .when(feed_row.isNull(), "batch_only")
        .when(feed_row == batch_row, "same")
        .otherwise("different")
    )
    return join_versions(
        replica_df.select(compare_cols),
        accounts_df.select(compare_cols),
        ["account_id"],
    ).select(
        "account_id",
        feed_row["balance"].alias("feed_balance"),
        batch_row["balance"].alias("batch_balance"),
        match_status.alias("verdict"),
    )
