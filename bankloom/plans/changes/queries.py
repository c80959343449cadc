"""Entry points that run the change log and feed jobs on a directory of tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_encode

from bankloom.entities import ACCOUNTS, CUSTOMERS
from bankloom.operators.columns import union_all
from bankloom.operators.messages import decode_messages
from bankloom.plans.bank import BankDataset
from bankloom.plans.changes import change_log, feed_archive
from bankloom.plans.cleaning.queries import SECOND_QUARTER_START, split_loads
from bankloom.plans.cleaning.rows import Cleaning
from bankloom.sources.dataset import Dataset
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse

THIRD_QUARTER_START = "2024-07-01"


def midnight_millis(iso_date: str) -> int:
    """Return midnight UTC on the given date in epoch milliseconds."""
    return int(datetime.fromisoformat(iso_date).replace(tzinfo=UTC).timestamp() * 1000)


def snapshot_then_follow_accounts(
    spark: SparkSession,
    data_dir: str,
    snapshot_at: str = SECOND_QUARTER_START,
    changes_at: str = THIRD_QUARTER_START,
) -> DataFrame:
    """Initialize a change log with an accounts snapshot as of ``snapshot_at``, then append the subsequent changes."""
    dataset = BankDataset(spark, data_dir)
    raw_customers_df, raw_accounts_df = (
        split_loads(dataset.raw(entity), snapshot_at)[0]
        for entity in (CUSTOMERS, ACCOUNTS)
    )
    customers_df = materialize(Cleaning(raw_customers_df, CUSTOMERS).typed)
    snapshot_df = materialize(Cleaning(raw_accounts_df, ACCOUNTS, customers_df).typed)
    log_table = Warehouse.temporary(spark).output("account_changes")
    change_log.write_snapshot(
        snapshot_df, [ACCOUNTS.key], "ACCOUNTS", midnight_millis(snapshot_at), log_table
    )
    change_log.write_changes(
        snapshot_df,
        dataset.typed(ACCOUNTS),
        [ACCOUNTS.key],
        "ACCOUNTS",
        midnight_millis(changes_at),
        log_table,
    )
    return log_table.read().selectExpr(
        ACCOUNTS.key, "op", "source.ts_ms AS source_ts_ms", "row_before", "row_after"
    )


def replay_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current state of each captured table from its snapshot and changes, and return all rows."""
    tables = change_log.rebuild_tables(
        Dataset(spark, data_dir).change_events(), Warehouse.temporary(spark)
    )
    return union_all(tables.values()).select(
        "table_name", "row_key", "row_image", "change_id", "event_count"
    )


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a field-level audit trail with the old and new value of each change."""
    audit_df = change_log.extract_field_changes(
        Dataset(spark, data_dir).change_events()
    )
    return Warehouse.temporary(spark).save("column_change_log", audit_df)


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events that indicate an earlier event was lost."""
    return change_log.find_chain_breaks(Dataset(spark, data_dir).change_events())


def decode_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each feed message to text and classify it as a JSON object, other JSON, plain text or empty."""
    return decode_messages(Dataset(spark, data_dir).feed_messages())


def list_feed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's topics and partitions with their offsets and sizes, flagging unexpected topics."""
    return feed_archive.describe_partitions(Dataset(spark, data_dir).feed_messages())


def compact_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed to the latest message per key and write it partitioned by topic."""
    compacted_df = feed_archive.compact(
        Dataset(spark, data_dir).feed_messages()
    ).withColumn("folder", url_encode("topic"))
    return (
        Warehouse.temporary(spark)
        .save("compacted_feed", compacted_df, partition_by=["folder"])
        .drop("folder")
    )


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the archived feed."""
    return feed_archive.find_offset_gaps(Dataset(spark, data_dir).feed_messages())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types observed in the schemaless feed, and when each first appeared."""
    return feed_archive.profile_json_fields(Dataset(spark, data_dir).feed_messages())


def reconcile_feed_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accounts rebuilt from the feed with those loaded from files."""
    dataset = BankDataset(spark, data_dir)
    return feed_archive.reconcile_accounts(
        dataset.feed_messages(), dataset.typed(ACCOUNTS)
    )
