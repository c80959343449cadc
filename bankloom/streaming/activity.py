"""Streaming aggregations and joins over the transactions and logins in the change feed."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    lag,
    lit,
    nvl,
    sequence,
    sha2,
    unhex,
    when,
    window,
)
from pyspark.sql.types import StructType

from bankloom.entities import LOGINS, TRANSACTIONS, Entity
from bankloom.functions.numbers import total
from bankloom.functions.text import NONE
from bankloom.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    add_seconds,
    seconds_between,
)
from bankloom.operators.changes import INSERT, SNAPSHOT
from bankloom.operators.columns import union_all
from bankloom.operators.messages import read_changes
from bankloom.plans.bank import FAILED_RESULTS
from bankloom.sources.day_log import to_epoch_day, collect_distinct_days
from bankloom.sources.folders import materialize
from bankloom.sources.tables import TOMBSTONE_COLUMN
from bankloom.streaming.runner import StreamJob, StreamRunner

REMOTE_CHANNELS = ("ONLINE", "P2P", "WIRE")
SESSION_GAP = 30 * MINUTE
LOGIN_LOOKBACK = 15 * MINUTE


def extract_inserted_rows(
    messages: DataFrame, streams: StreamRunner, entity: Entity, *columns: str
) -> DataFrame:
    """Select columns from an entity's insert and snapshot events, with a payload ``digest`` for deduplication."""
    topic_messages = messages.filter(
        col("topic") == streams.feed.topic(entity.name.upper())
    )
    events = read_changes(
        topic_messages, StructType([entity.schema[name] for name in columns])
    )
    digest = unhex(sha2("msg_value", 256))
    return events.filter(col("op").isin(INSERT, SNAPSHOT)).select(
        *columns, digest.alias("digest")
    )


def keep_hourly_totals(messages: DataFrame, streams: StreamRunner) -> StreamJob:
    """Maintain the count and amount of new transactions per hour and channel, deduplicating redeliveries."""
    transactions = extract_inserted_rows(
        messages, streams, TRANSACTIONS, "ts", "channel", "status", "amount"
    ).dropna(subset="ts")
    totals = (
        transactions.dropDuplicates(["digest"])
        .groupBy(
            floor_time("ts", HOUR).alias("hour_start"),
            coalesce("channel", lit(NONE)).alias("channel"),
        )
        .agg(
            F.count("*").alias("txn_count"),
            count_if(col("status") == "DECLINED").alias("declined_count"),
            total("amount").alias("total_amount"),
        )
    )
    return streams.maintain("hourly_channel_totals", totals, ["hour_start", "channel"])


def watch_velocity(
    messages: DataFrame, streams: StreamRunner, min_transactions: int = 5
) -> StreamJob:
    """Track the ten-minute windows (five-minute slide) in which an account has at least ``min_transactions``."""
    transactions = extract_inserted_rows(
        messages, streams, TRANSACTIONS, "src_account_id", "ts", "amount"
    )
    windows = (
        transactions.dropna(subset=["src_account_id", "ts"])
        .dropDuplicates(["digest"])
        .groupBy("src_account_id", window("ts", "10 minutes", "5 minutes"))
        .agg(F.count("*").alias("txn_count"), total("amount").alias("total_amount"))
        .selectExpr(
            "src_account_id AS account_id",
            "window.start AS window_start",
            "txn_count",
            "total_amount",
        )
    )
    high_velocity = windows.filter(col("txn_count") >= min_transactions)
    return streams.maintain(
        "account_velocity", high_velocity, ["account_id", "window_start"]
    )


def with_session_start(logins: DataFrame) -> DataFrame:
    """Add ``session_start`` to each login. A session ends after more than ``SESSION_GAP`` of inactivity.

    Logins in the same time bucket of that length always share a session, so the window function runs over buckets
    rather than individual logins.
    """
    logins = logins.withColumn("slot", floor_time("ts", SESSION_GAP))
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = coalesce(
        seconds_between(lag("last").over(customer_window), "first") <= SESSION_GAP,
        lit(False),
    )
    buckets = (
        logins.groupBy("customer_id", "slot")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .withColumn("opening", when(~is_same_session, col("first")))
        .select(
            "customer_id",
            "slot",
            F.max("opening").over(customer_window).alias("session_start"),
        )
    )
    return logins.join(buckets, ["customer_id", "slot"]).drop("slot")


def _summarize_sessions(logins: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate logins per session, counting distinct digests so that redeliveries count once."""
    return logins.groupBy("customer_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        count_distinct("digest").alias("login_count"),
        count_distinct(when(col("result").isin(*FAILED_RESULTS), col("digest"))).alias(
            "failure_count"
        ),
        count_distinct("device_id").alias("device_count"),
        *extra_aggs,
    )


def keep_login_sessions(messages: DataFrame, streams: StreamRunner) -> StreamJob:
    """Maintain a table of each customer's login sessions.

    A late login can merge two sessions, which Spark's session windows only support within the watermark. Logins
    are therefore stored in a log partitioned by day, and each batch recomputes the sessions it affects. It reads
    the days of its own logins, and expands that range only while an affected session may extend beyond it.
    """
    key = ["customer_id", "session_start"]
    logins = extract_inserted_rows(
        messages, streams, LOGINS, "customer_id", "ts", "device_id", "result"
    )
    logins = logins.dropna(subset=["customer_id", "ts"])
    log = streams.warehouse.day_log("session_logins", logins.schema, "ts")
    sessions = streams.warehouse.keyed_output("login_sessions", key)
    sessions.ensure(_summarize_sessions(with_session_start(log.read([]))).schema)
    required_days = sequence(
        to_epoch_day(add_seconds("session_start", -SESSION_GAP)),
        to_epoch_day(add_seconds("session_end", SESSION_GAP)),
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        is_new = col("batch") == label
        log.append(batch, label)
        days = collect_distinct_days(batch, to_epoch_day("ts"))
        for iteration in count():
            history = materialize(
                with_session_start(
                    log.read(days).join(batch, "customer_id", "left_semi")
                )
            )
            summaries = _summarize_sessions(history, F.max(is_new).alias("is_new"))
            updated = materialize(summaries.filter("is_new").drop("is_new"))
            missing_days = (
                collect_distinct_days(updated, explode(required_days)) & log.days()
            ) - days
            if not missing_days:
                break
            days |= {
                day + offset
                for day in missing_days
                for offset in range(1 - 2**iteration, 2**iteration)
            }
        previous = with_session_start(
            history.filter(~is_new)
            .join(updated, key, "left_semi")
            .drop("session_start")
        )
        tombstones = (
            previous.select(key)
            .distinct()
            .join(updated, key, "left_anti")
            .withColumn(TOMBSTONE_COLUMN, lit(True))
        )
        sessions.apply_changes(
            union_all([updated.withColumn(TOMBSTONE_COLUMN, lit(False)), tombstones]),
            label,
        )

    return StreamJob(
        [streams.each_batch("login_sessions", logins, write_batch, sessions)],
        sessions.read,
    )


def join_payments_with_logins(
    messages: DataFrame, accounts: DataFrame, streams: StreamRunner
) -> StreamJob:
    """Join each remote payment to its customer's successful logins within the preceding ``LOGIN_LOOKBACK``.

    Either side may arrive first, so both are stored in a log partitioned by day. Each batch reads only its own
    days, joins on customer and time bucket, and appends the new matches. Duplicate matches keep the smallest gap.
    """
    logins = extract_inserted_rows(
        messages, streams, LOGINS, "login_id", "customer_id", "ts", "result"
    ).filter("result = 'SUCCESS'")
    payments = extract_inserted_rows(
        messages, streams, TRANSACTIONS, "txn_id", "src_account_id", "ts", "channel"
    )
    events = union_all(
        [
            logins.dropna(),
            payments.filter(col("channel").isin(*REMOTE_CHANNELS)).dropna(),
        ]
    )
    owners = accounts.selectExpr("account_id AS src_account_id", "customer_id AS owner")
    key = ["txn_id", "login_id", "customer_id"]
    join_key = ["customer_id", "slot"]
    bucket = floor_time("ts", LOGIN_LOOKBACK)
    # A login can also match payments in the next time bucket.
    buckets = array_compact(
        array(
            bucket,
            when(col("login_id").isNotNull(), add_seconds(bucket, LOGIN_LOOKBACK)),
        )
    )

    def to_log_entries(df: DataFrame) -> DataFrame:
        enriched = df.join(owners, "src_account_id", "left").withColumn(
            "customer_id", nvl("customer_id", "owner")
        )
        return enriched.select(*key, "ts", explode(buckets).alias("slot")).dropna(
            subset="customer_id"
        )

    def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*key).agg(F.min("gap_seconds").alias("gap_seconds"))

    log = streams.warehouse.day_log(
        "logins_and_payments", to_log_entries(events).schema, "slot"
    )
    table = streams.warehouse.output("payments_after_login")
    table.ensure(
        "txn_id string, login_id string, customer_id string, gap_seconds bigint"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        entries = materialize(to_log_entries(batch).distinct())
        log.append(entries, label)
        candidates = log.read(
            collect_distinct_days(entries, to_epoch_day("slot"))
        ).join(entries, join_key, "left_semi")
        candidates = materialize(
            candidates.groupBy(entries.columns).agg(
                F.min(col("batch") == label).alias("is_new")
            )
        )
        login_entries = (
            candidates.drop("txn_id")
            .dropna()
            .withColumnsRenamed({"ts": "login_ts", "is_new": "is_new_login"})
        )
        gap = seconds_between("login_ts", "ts")
        pairs = (
            candidates.drop("login_id")
            .dropna()
            .join(login_entries, join_key)
            .filter("is_new OR is_new_login")
        )
        table.append(
            deduplicate_pairs(
                pairs.filter(gap.between(0, LOGIN_LOOKBACK)).withColumn(
                    "gap_seconds", gap
                )
            ),
            label,
        )

    query = streams.each_batch("payments_after_login", events, write_batch, table)
    return StreamJob([query], lambda: deduplicate_pairs(table.read()))


def screen_payments(
    messages: DataFrame, sanctioned_accounts: DataFrame, streams: StreamRunner
) -> StreamJob:
    """Flag each source or destination account of a new transaction found in the static ``sanctioned_accounts``."""
    sides = create_map(lit("src"), "src_account_id", lit("dst"), "dst_account_id")
    key = ["txn_id", "side", "account_id"]
    flagged = (
        extract_inserted_rows(
            messages,
            streams,
            TRANSACTIONS,
            "txn_id",
            "src_account_id",
            "dst_account_id",
        )
        .select("txn_id", explode(sides).alias("side", "account_id"))
        .dropna()
        .join(sanctioned_accounts, "account_id")
        .select(*key, "customer_id", "sanction_ids")
    )
    table = streams.warehouse.keyed_output("screened_payments", key)
    table.ensure(flagged.schema)

    def write_batch(batch: DataFrame, label: str) -> None:
        # The upsert is idempotent for redeliveries, so this job needs no deduplication state.
        table.apply_changes(batch.distinct(), label)

    return StreamJob(
        [streams.each_batch("screened_payments", flagged, write_batch, table)],
        table.read,
    )
