"""Queries that run one pipeline step against a dataset directory, to debug a job's output or test a rule change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, get_json_object

from bankloom.entities import (
    ACCOUNTS,
    CUSTOMERS,
    DEVICES,
    GEOS,
    LINEAGE_COLUMNS,
    LOGINS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
)
from bankloom.functions import numbers, text, times
from bankloom.operators import changes, columns, dedupe, messages, rules
from bankloom.operators.merge import merge_upsert
from bankloom.plans.bank import BankDataset
from bankloom.plans.changes.queries import THIRD_QUARTER_START, midnight_millis
from bankloom.plans.cleaning.jobs import clean_all
from bankloom.plans.cleaning.queries import SECOND_QUARTER_START, split_loads
from bankloom.plans.cleaning.rows import Cleaning, drop_lineage
from bankloom.plans.quality import raw_checks
from bankloom.plans.reporting.extracts import sort_by_key
from bankloom.sources import feed
from bankloom.sources.dataset import Dataset, scan_table
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming.queries import build_two_quarter_feed


def _compare_raw_and_clean(
    dataset: Dataset, entity: Entity, column: str, clean_fn: Callable[[Column], Column]
) -> DataFrame:
    raw_value = col(column)
    return dataset.raw(entity).select(
        *LINEAGE_COLUMNS,
        raw_value.alias("raw_value"),
        clean_fn(raw_value).alias("clean_value"),
    )


def whitespace_normalized_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in raw customer addresses."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), CUSTOMERS, "address", text.collapse_whitespace
    )


def normalized_payer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the source account IDs of raw transactions."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), TRANSACTIONS, "src_account_id", text.normalize_code
    )


def lower_case_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase raw customer emails."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), CUSTOMERS, "email", text.normalize_email
    )


def title_case_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw merchant names to title case."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), MERCHANTS, "name", text.title_case
    )


def filled_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null merchant IDs in raw transactions with the placeholder token."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), TRANSACTIONS, "merchant_id", text.fill_null_token
    )


def normalized_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw customer phone numbers to international format."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), CUSTOMERS, "phone", text.normalize_phone
    )


def parsed_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw dates of birth from mixed formats."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), CUSTOMERS, "dob", times.parse_mixed_date
    )


def iso_transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw transaction timestamps to ISO 8601 strings."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), TRANSACTIONS, "ts", times.normalize_timestamp
    )


def strictly_parsed_login_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw login timestamps, accepting only ISO 8601 strings."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), LOGINS, "ts", times.iso_to_timestamp
    )


def decimal_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round raw account balances to two decimal places, defaulting missing values to 0."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), ACCOUNTS, "balance", numbers.round_money
    )


def numeric_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw transaction amounts as numbers, returning null for invalid values."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), TRANSACTIONS, "amount", numbers.coerce_numeric
    )


def integer_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ZIP codes as integers, returning null for invalid values."""
    return _compare_raw_and_clean(
        Dataset(spark, data_dir), CUSTOMERS, "zip", numbers.strict_integer
    )


def stored_raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw accounts table as stored."""
    return scan_table(spark, Dataset(spark, data_dir).path("raw_accounts"))


def devices_without_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw devices without the lineage columns."""
    return drop_lineage(Dataset(spark, data_dir).raw(DEVICES))


def geos_with_non_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw locations with a non-null key."""
    return columns.drop_null_keys(Dataset(spark, data_dir).raw(GEOS), GEOS.key)


def merchants_cast_uncleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw merchants to the typed schema without cleaning them."""
    return columns.conform_schema(
        Dataset(spark, data_dir).raw(MERCHANTS), MERCHANTS.schema
    )


def missing_login_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return not-null violations in raw logins."""
    return raw_checks.check_not_null(Dataset(spark, data_dir).raw(LOGINS), LOGINS)


def account_values_out_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw account values that exceed length limits or are invalid numbers."""
    return raw_checks.check_bounds(Dataset(spark, data_dir).raw(ACCOUNTS), ACCOUNTS)


def _raw_with_normalized_key(dataset: Dataset, entity: Entity) -> DataFrame:
    return columns.drop_null_keys(
        dataset.raw(entity).withColumn(entity.key, text.normalize_code(entity.key)),
        entity.key,
    )


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction IDs that would violate the primary key without deduplication."""
    return rules.check_primary_key(
        _raw_with_normalized_key(Dataset(spark, data_dir), TRANSACTIONS),
        [TRANSACTIONS.key],
    )


def logins_of_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed logins that violate the foreign key to customers."""
    bank = BankDataset(spark, data_dir)
    return rules.check_foreign_key(
        bank.typed(LOGINS), bank.stored(CUSTOMERS), CUSTOMERS.key
    )


def first_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null raw value of each column per customer."""
    customers = _raw_with_normalized_key(Dataset(spark, data_dir), CUSTOMERS)
    return drop_lineage(
        dedupe.first_non_null_by_key(customers, [CUSTOMERS.key], LINEAGE_COLUMNS)
    )


def first_arrivals_of_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from raw logins, keeping the lineage of the first occurrence."""
    return dedupe.distinct_rows(Dataset(spark, data_dir).raw(LOGINS), LINEAGE_COLUMNS)


def first_geo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw locations by key, keeping the first row."""
    return dedupe.first_row_by_key(
        _raw_with_normalized_key(Dataset(spark, data_dir), GEOS),
        [GEOS.key],
        LINEAGE_COLUMNS,
    )


def last_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw accounts by key, keeping the last row."""
    return dedupe.last_row_by_key(
        _raw_with_normalized_key(Dataset(spark, data_dir), ACCOUNTS),
        [ACCOUNTS.key],
        LINEAGE_COLUMNS,
    )


def merchants_merged_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert merchants from later loads into the first quarter's merchants."""
    q1_loads, later_loads = split_loads(
        Dataset(spark, data_dir).raw(MERCHANTS), SECOND_QUARTER_START
    )
    return merge_upsert(
        Cleaning(q1_loads, MERCHANTS).typed,
        Cleaning(later_loads, MERCHANTS).typed,
        [MERCHANTS.key],
    )


def customers_in_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed customers sorted by ID."""
    return sort_by_key(BankDataset(spark, data_dir).typed(CUSTOMERS), CUSTOMERS.key)


def merchant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one CDC snapshot event per typed merchant."""
    source = changes.change_source(
        feed.SOURCE_SCHEMA, "MERCHANTS", midnight_millis(THIRD_QUARTER_START)
    )
    return changes.snapshot_events(
        BankDataset(spark, data_dir).typed(MERCHANTS), [MERCHANTS.key], source
    )


def merchant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CDC events for the differences between the first quarter's typed merchants and the current ones."""
    bank = BankDataset(spark, data_dir)
    q1_merchants = Cleaning(
        split_loads(bank.raw(MERCHANTS), SECOND_QUARTER_START)[0], MERCHANTS
    ).typed
    source = changes.change_source(
        feed.SOURCE_SCHEMA, "MERCHANTS", midnight_millis(THIRD_QUARTER_START)
    )
    return changes.capture_changes(
        q1_merchants, bank.typed(MERCHANTS), [MERCHANTS.key], source
    )


def merchant_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant CDC messages that a feed consumer receives after the initial snapshot."""
    feed_messages = build_two_quarter_feed(Dataset(spark, data_dir), [MERCHANTS])
    feed_messages = feed_messages.selectExpr(
        "topic", "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )
    return feed_messages.filter(
        get_json_object("msg_value", "$.__op") != changes.SNAPSHOT
    )


def captured_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC events for the captured tables."""
    events = Dataset(spark, data_dir).change_events()
    return changes.filter_captured_tables(
        events, feed.SOURCE_SCHEMA, feed.CAPTURED_TABLES
    )


def event_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic that each captured event is routed to."""
    return changes.route_topics(
        captured_events(spark, data_dir), feed.TOPIC_PREFIX
    ).select("change_id", "topic")


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row image and ``__deleted`` flag published for each captured event."""
    return changes.rewrite_deletes(captured_events(spark, data_dir)).select(
        "change_id", "row", "__deleted"
    )


def event_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC metadata columns for each captured event."""
    events = changes.add_change_metadata(captured_events(spark, data_dir))
    return events.select("change_id", "__op", "__table", "__source_ts_ms")


def flat_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten account CDC events into typed columns."""
    events = changes.filter_captured_tables(
        Dataset(spark, data_dir).change_events(), feed.SOURCE_SCHEMA, ["ACCOUNTS"]
    )
    return changes.unwrap_changes(changes.rewrite_deletes(events), ACCOUNTS.schema)


def feed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct topics in the feed, sorted by name."""
    return messages.list_topics(Dataset(spark, data_dir).feed_messages())


def absent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected topics that are missing from the feed."""
    return messages.missing_topics(feed.EXPECTED_TOPICS, feed_topics(spark, data_dir))


def expected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed messages to the expected topics."""
    return messages.select_expected_topics(
        Dataset(spark, data_dir).feed_messages(), feed.EXPECTED_TOPICS
    )


def stored_feed_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected topic has stored messages."""
    summary = materialize(messages.summarize_topics(expected_messages(spark, data_dir)))
    liveness = messages.feed_liveness(summary, feed.EXPECTED_TOPICS)
    return liveness.select("topic", "present", "message_count", "check_passed")


def first_messages(spark: SparkSession, data_dir: str, per_topic: int = 1) -> DataFrame:
    """Return the first ``per_topic`` messages of each topic."""
    return messages.sample_per_topic(
        Dataset(spark, data_dir).feed_messages(), per_topic
    )


def message_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded messages by topic, value kind and CDC operation."""
    decoded = messages.decode_messages(Dataset(spark, data_dir).feed_messages())
    return decoded.groupBy("topic", "value_kind", "op").agg(
        count("*").alias("message_count")
    )
