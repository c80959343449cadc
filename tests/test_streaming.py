"""Tests that streaming jobs match their batch results regardless of batching, input order and restarts."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bankloom.entities import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    ENTITIES,
    LOGINS,
    SANCTIONS,
    TRANSACTIONS,
)
from bankloom.plans.bank import BankDataset
from bankloom.plans.cleaning.sql import TYPED_TABLE_QUERIES
from bankloom.plans.monitoring.screening import find_sanctioned_accounts
from bankloom.sources import feed
from bankloom.sources.day_log import DayPartitionedLog
from bankloom.sources.folders import materialize
from bankloom.sources.tables import KeyedTable, Table
from bankloom.streaming import activity, change_feed, loading, queries, sql
from bankloom.streaming.capture import ChangeCapturePublisher
from bankloom.streaming.runner import StreamRunner
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.shuffles import measure_shuffle_bytes


def drop_last_checkpoint_commits(warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def replay(spark, warehouse, odd_dir, tmp_path):
    """Run a job on an unordered table in three micro-batches, with a crash and restart after the second."""

    def replay(table_name, schema, start_job):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        batch_size = table.num_rows // 3 + 1
        for batch_ids in ([0, 1], [2]):
            drop_last_checkpoint_commits(warehouse)
            for batch_id in batch_ids:
                pq.write_table(
                    table.slice(batch_id * batch_size, batch_size),
                    input_dir / f"{batch_id}.parquet",
                )
            result = start_job(
                feed.stream_table(spark, str(input_dir), schema, files_per_batch=1),
                StreamRunner(warehouse),
            ).result()
        return result

    return replay


@pytest.fixture
def send(spark, tmp_path):
    """Append one change message per row image to a file-based feed and return the feed path."""
    offsets = iter(range(1000))

    def send(table, *images):
        values = [json.dumps({"__op": "c", **image}).encode() for image in images]
        rows = [
            (feed.TOPICS[table], 0, next(offsets), datetime(2024, 1, 1), None, value)
            for value in values
        ]
        spark.createDataFrame(rows, feed.MESSAGE_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        return str(tmp_path / "feed")

    return send


@pytest.mark.parametrize("name", ["transactions", "customers", "geos", "accounts"])
def test_typed_tables_match_batch_results(spark, warehouse, odd_dir, replay, name):
    entity = ENTITIES[name]
    bank = BankDataset(spark, odd_dir)
    if entity.parent:
        warehouse.typed(CUSTOMERS).replace(bank.typed(CUSTOMERS))
    typed_df = replay(
        f"raw_{name}",
        entity.raw_schema,
        lambda raw_df, runner: loading.maintain_typed_table(raw_df, entity, runner),
    )
    assert_matches_sql(typed_df, TYPED_TABLE_QUERIES[name], odd_dir)
    assert_same_rows(
        warehouse.rejected(entity).read().collect(),
        bank.cleaning(entity).rejected_rows.collect(),
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (change_feed.keep_account_replica, sql.STREAM_ACCOUNT_REPLICA),
        (change_feed.watch_silences, sql.STREAM_FEED_SILENCES),
        (activity.keep_hourly_totals, sql.STREAM_HOURLY_CHANNEL_TOTALS),
        (activity.watch_velocity, sql.STREAM_ACCOUNT_VELOCITY),
        (activity.keep_login_sessions, sql.STREAM_LOGIN_SESSIONS),
    ],
    ids=["replica", "silences", "hourly totals", "velocity", "sessions"],
)
def test_feed_jobs_match_sql(odd_dir, replay, job, expected):
    assert_matches_sql(
        replay("feed_messages", feed.MESSAGE_SCHEMA, job), expected, odd_dir
    )


def test_payments_after_login_match_sql(spark, odd_dir, replay):
    accounts_df = BankDataset(spark, odd_dir).stored(ACCOUNTS)

    def start_job(messages_df, runner):
        return activity.join_payments_with_logins(messages_df, accounts_df, runner)

    assert_matches_sql(
        replay("feed_messages", feed.MESSAGE_SCHEMA, start_job),
        sql.STREAM_PAYMENTS_AFTER_LOGIN,
        odd_dir,
    )


def test_payment_screening_matches_sql(spark, odd_dir, replay):
    sanctioned_df = materialize(
        find_sanctioned_accounts(
            *BankDataset(spark, odd_dir).for_joining(ACCOUNTS, CUSTOMERS, SANCTIONS)
        )
    )

    def start_job(messages_df, runner):
        return activity.screen_payments(messages_df, sanctioned_df, runner)

    assert_matches_sql(
        replay("feed_messages", feed.MESSAGE_SCHEMA, start_job),
        sql.STREAM_SCREEN_PAYMENTS,
        odd_dir,
    )


def test_published_messages_are_complete_unique_and_consumable(
    spark, odd_dir, replay, tmp_path
):
    sink = str(tmp_path / "feed")
    messages_df = replay(
        "change_events",
        feed.EVENT_SCHEMA,
        partial(change_feed.publish_changes, sink=sink),
    )
    _, expected = run_sql(
        f"SELECT change_id, topic, encode(msg_value) FROM ({sql.PUBLISH_CHANGE_FEED})",
        odd_dir,
    )
    assert_same_rows(
        messages_df.select("offset_no", "topic", "msg_value").collect(), expected
    )
    key_partitions = messages_df.select("msg_key", "partition_no").distinct().collect()
    assert len(key_partitions) == len(dict(key_partitions)) and set(
        dict(key_partitions).values()
    ) == {0, 1, 2}
    _, [(captured_count,)] = run_sql(
        f"SELECT count(*) FROM ({sql.CAPTURED_EVENTS})", odd_dir
    )
    quarantined_df = feed.read_feed(spark, sink).filter(
        f"topic = '{feed.FeedSettings().quarantine_topic}'"
    )
    assert quarantined_df.count() == captured_count - len(expected) > 0
    assert sum(
        row.message_count for row in change_feed.check_feed(spark, sink).collect()
    ) == len(expected)


def test_late_login_merges_two_sessions_after_failed_batch(
    spark, monkeypatch, warehouse, send
):
    def process_logins(*login_times):
        source = send(
            "LOGINS",
            *[
                {"CUSTOMER_ID": "C-1", "TS": f"2024-01-01T{time}"}
                for time in login_times
            ],
        )
        job = activity.keep_login_sessions(
            feed.subscribe_changes(spark, source), StreamRunner(warehouse)
        )
        return sorted(row.login_count for row in job.result().collect())

    assert process_logins("10:00", "11:00", "11:30:01") == [1, 1, 1]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(KeyedTable, "apply_changes")
        process_logins("10:30")
    assert process_logins("10:00") == [1, 3]


def test_subscribing_from_latest_skips_backlog(spark, warehouse, send):
    source = send("GEOS", {}, {})
    messages_df = feed.subscribe_changes(spark, source, start="latest")
    send("GEOS", {})
    send("ALERTS", {})
    received_df = change_feed.persist_messages(
        messages_df, StreamRunner(warehouse)
    ).result()
    assert sorted(row.offset_no for row in received_df.collect()) == [2, 3]
    assert (
        not change_feed.check_feed(spark, source, start="latest", wait_seconds=0.1)
        .first()
        .check_passed
    )


def test_kafka_record_conversion_round_trips(spark):
    kafka_df = spark.sql(
        "VALUES ('t', 2, 9L, timestamp_millis(1500), X'01', X'02') t(topic, partition, offset, timestamp, key, value)"
    )
    messages_df = feed.from_kafka(kafka_df)
    assert messages_df.collect() == [
        ("t", 2, 9, datetime(1970, 1, 1, 0, 0, 1, 500_000), b"\1", b"\2")
    ]
    assert feed.to_kafka(messages_df).first().asDict() == {
        "topic": "t",
        "partition": 2,
        "key": b"\1",
        "value": b"\2",
    }


def test_file_stream_ingests_each_file_exactly_once(warehouse, tmp_path):
    def ingest_files(files):
        drop_last_checkpoint_commits(warehouse)
        for name, text in files.items():
            path = tmp_path / "inbox" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
            if "old" in name:
                os.utime(path, (86400 * 365, 86400 * 365))
        ingested_df = loading.ingest_new_files(
            str(tmp_path / "inbox"), LOGINS, StreamRunner(warehouse)
        ).result()
        return sorted(ingested_df.select("login_id", "rownum_in_file").collect())

    first_batch = {
        "1/logins_raw.csv": "login_id\nL-1\nL-x,surplus\nL-2",
        "1/logins.csv": "login_id\nL-y",
    }
    assert ingest_files(first_batch) == [("L-1", 1), ("L-2", 2)]
    second_batch = {
        "old/logins_raw.txt": "ts\tlogin_id\n\tL-3",
        "3/logins_raw.csv": "unknown\nL-z",
    }
    assert ingest_files(second_batch) == [("L-1", 1), ("L-2", 2), ("L-3", 1)]
    assert warehouse.quarantine("landing").read().count() == 3
    batch_with_overwrite = {
        "1/logins_raw.csv": 'login_id,ts\n"L\r4",x\r\nL-5',
        "[a b]/logins_raw.csv": "login_id\nL-6",
    }
    expected = [("L\r4", 1), ("L-1", 1), ("L-2", 2), ("L-3", 1), ("L-5", 2), ("L-6", 1)]
    assert ingest_files(batch_with_overwrite) == expected
    assert ingest_files({}) == expected


@pytest.fixture
def rows_read(monkeypatch, warehouse):
    """Record the total row count of the input files for each read of a day-partitioned log in the warehouse."""
    row_counts = []
    original_read = DayPartitionedLog.read

    def read_and_count(log, days):
        df = original_read(log, days)
        if log._path.startswith(warehouse.root):
            row_counts.append(
                sum(pq.read_metadata(path).num_rows for path in df.inputFiles())
            )
        return df

    monkeypatch.setattr(DayPartitionedLog, "read", read_and_count)
    return row_counts


@pytest.fixture
def arrive(spark, tmp_path):
    """Append raw (January ingest day, values) records to an entity's input directory and return its stream."""
    row_numbers = iter(range(1, 1000))

    def append_raw_records(entity, *records):
        lineage = [
            {"ingest_ts": datetime(2024, 1, day), "rownum_in_file": next(row_numbers)}
            for day, _ in records
        ]
        rows = [
            {**metadata, "source_file": "in.csv", **values}
            for metadata, (_, values) in zip(lineage, records)
        ]
        spark.createDataFrame(rows, entity.raw_schema).coalesce(1).write.parquet(
            f"{tmp_path}/{entity.name}", "append"
        )
        return feed.stream_table(spark, f"{tmp_path}/{entity.name}", entity.raw_schema)

    return append_raw_records


def test_transaction_batch_reads_only_partitions_containing_its_keys(
    warehouse, arrive, rows_read
):
    def process_transactions(*versions):
        raw_df = arrive(
            TRANSACTIONS,
            *[
                (day, {"txn_id": key, "status": status})
                for day, key, status in versions
            ],
        )
        typed_df = loading.maintain_typed_table(
            raw_df, TRANSACTIONS, StreamRunner(warehouse)
        ).result()
        return dict(typed_df.select("txn_id", "status").collect())

    process_transactions(
        *[(day, f"T-{day}-{n}", "X") for day in range(1, 21) for n in range(3)],
        (2, "T-1-0", "Y"),
    )
    assert process_transactions((25, "T-1-0", "X"))["T-1-0"] == "Y"
    assert rows_read == [61, 8]


def test_state_has_one_row_per_transaction_with_versions_months_apart(
    spark, warehouse, tmp_path
):
    def process_transactions(*versions):
        lineage = {"source_file": "in.csv", "rownum_in_file": 1}
        rows = [
            {**lineage, "ingest_ts": datetime(2024, m, 1), "txn_id": key, "status": s}
            for m, key, s in versions
        ]
        spark.createDataFrame(rows, TRANSACTIONS.raw_schema).coalesce(1).write.parquet(
            f"{tmp_path}/raw", "append"
        )
        raw_df = feed.stream_table(spark, f"{tmp_path}/raw", TRANSACTIONS.raw_schema)
        job = loading.maintain_typed_table(
            raw_df, TRANSACTIONS, StreamRunner(warehouse)
        )
        statuses = dict(job.result().select("txn_id", "status").collect())
        assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == len(
            statuses
        )
        return statuses

    assert process_transactions((2, "T-1", "X"), (6, "t-1", "Y"), (7, "T-2", "X")) == {
        "T-1": "Y",
        "T-2": "X",
    }
    second_batch = (
        (12, "T-1", "X"),
        (1, "T-2", "Z"),
        (9, "T-3", "X"),
        (10, "T-3", "X" * 121),
    )
    assert process_transactions(*second_batch) == {"T-1": "Y", "T-2": "X", "T-3": "X"}


def test_login_batch_reads_only_partitions_spanned_by_its_sessions(
    spark, warehouse, send, rows_read
):
    def process_logins(*login_times):
        source = send(
            "LOGINS",
            *[{"CUSTOMER_ID": "C-1", "TS": f"2024-01-{time}"} for time in login_times],
        )
        job = activity.keep_login_sessions(
            feed.subscribe_changes(spark, source), StreamRunner(warehouse)
        )
        return sorted(row.login_count for row in job.result().collect())[-2:]

    assert process_logins(
        *[f"{day:02}T12:00" for day in range(1, 21)], "06T00:10", "06T00:20"
    ) == [1, 2]
    rows_read.clear()
    assert process_logins("05T23:50") == [1, 3]
    assert max(rows_read) == 5


def test_payment_batch_reads_only_relevant_day_partitions(
    spark, warehouse, send, rows_read
):
    accounts_df = materialize(
        spark.sql("SELECT 'A-1' AS account_id, 'C-1' AS customer_id")
    )

    def send_and_join(table, *images):
        messages_df = feed.subscribe_changes(spark, send(table, *images))
        return (
            activity.join_payments_with_logins(
                messages_df, accounts_df, StreamRunner(warehouse)
            )
            .result()
            .collect()
        )

    login = {"CUSTOMER_ID": "C-1", "RESULT": "SUCCESS"}
    logins = [
        {**login, "LOGIN_ID": f"L-{day}", "TS": f"2024-01-{day}T23:55"}
        for day in range(10, 30)
    ]
    assert not send_and_join("LOGINS", *logins)
    payment = {
        "TXN_ID": "T-1",
        "SRC_ACCOUNT_ID": "A-1",
        "CHANNEL": "P2P",
        "TS": "2024-01-16T00:05",
    }
    assert send_and_join("TRANSACTIONS", payment) == [("T-1", "L-15", "C-1", 600)]
    assert rows_read == [40, 3]


def test_accounts_are_rejected_while_their_customer_is_missing_or_invalid(
    warehouse, arrive
):
    def process_batch(customers, accounts):
        accounts = [
            (day, {"account_id": key, "customer_id": owner})
            for day, key, owner in accounts
        ]
        streams = arrive(CUSTOMERS, *customers), arrive(ACCOUNTS, *accounts)
        typed_df = loading.maintain_parent_child_tables(
            *streams, ACCOUNTS, StreamRunner(warehouse)
        ).result()
        rejected_df = warehouse.rejected(ACCOUNTS).read()
        return [
            sorted(df.select("account_id", "customer_id").collect())
            for df in (typed_df, rejected_df)
        ]

    customer_1, customer_2 = (
        {"customer_id": key, "zip": "1"} for key in ("C-1", "C-2")
    )
    expected_without_customer_2 = [[("A-1", "C-1")], [("A-1", "C-2"), ("A-2", "C-2")]]
    assert (
        process_batch(
            [(5, customer_1)], [(5, "A-1", "C-1"), (6, "A-1", "C-2"), (6, "A-2", "C-2")]
        )
        == expected_without_customer_2
    )
    assert process_batch([(7, customer_2)], []) == [
        [("A-1", "C-2"), ("A-2", "C-2")],
        [],
    ]
    drop_last_checkpoint_commits(warehouse)
    assert (
        process_batch([(1, {**customer_2, "city": "x" * 61})], [])
        == expected_without_customer_2
    )


def test_late_customer_reads_only_partitions_of_its_accounts_even_if_reassigned(
    warehouse, arrive, rows_read
):
    def process_batch(customers, accounts):
        customers = [(day, {"customer_id": key, "zip": "1"}) for day, key in customers]
        accounts = [
            (day, {"account_id": key, "customer_id": owner})
            for day, key, owner in accounts
        ]
        streams = arrive(CUSTOMERS, *customers), arrive(ACCOUNTS, *accounts)
        typed_df = loading.maintain_parent_child_tables(
            *streams, ACCOUNTS, StreamRunner(warehouse)
        ).result()
        return dict(typed_df.select("account_id", "customer_id").collect())

    matched_accounts = [(day, f"A-{day}", f"C-{day}") for day in range(1, 21)]
    expected_owners = {key: owner for _, key, owner in matched_accounts} | {
        "A-MOVED": "C-1"
    }
    edge_cases = [
        (3, "A-WAITS", "C-LATE"),
        (3, "A-MOVED", "C-LATE"),
        (9, "A-MOVED", "C-1"),
        (15, None, "C-1"),
    ]
    assert (
        process_batch(
            [(day, owner) for day, _, owner in matched_accounts],
            matched_accounts + edge_cases,
        )
        == expected_owners
    )
    rows_read.clear()
    assert process_batch([(25, "C-LATE")], [(26, " ", None)]) == expected_owners | {
        "A-WAITS": "C-LATE"
    }
    assert rows_read == [1, 3, 5]
    assert sorted(
        row.ingest_ts.day for row in warehouse.rejected(ACCOUNTS).read().collect()
    ) == [15, 26]


def test_replaying_change_feed_rebuilds_warehouse_tables(spark, odd_dir):
    tables = defaultdict(dict)
    offsets = defaultdict(list)
    partitions = {}
    for row in sorted(
        queries.warehouse_to_feed(spark, odd_dir).collect(),
        key=lambda row: row.offset_no,
    ):
        entity, value = ENTITIES[row.topic.split(".")[2].lower()], json.loads(
            row.msg_value, parse_float=Decimal
        )
        assert json.loads(row.msg_key) == {entity.key.upper(): row.business_key}
        assert (row.business_key in tables[entity]) == (row.op in "ud")
        assert row.source_ts_ms == (1711929600000 if row.op == "r" else 1719792000000)
        assert (
            partitions.setdefault((row.topic, row.msg_key), row.partition_no)
            == row.partition_no
            < 3
        )
        offsets[row.topic, row.partition_no].append(row.offset_no)
        tables[entity][row.business_key] = (
            None if row.op == "d" else [value[name.upper()] for name in entity.columns]
        )
    assert all(
        partition_offsets == list(range(len(partition_offsets)))
        for partition_offsets in offsets.values()
    )
    for name, entity in ENTITIES.items():
        _, rows = run_sql(TYPED_TABLE_QUERIES[name], odd_dir)
        expected = [
            [value.isoformat() if isinstance(value, date) else value for value in row]
            for row in rows
        ]
        assert_same_rows(filter(None, tables[entity].values()), expected)


@pytest.mark.parametrize("stops_at", ["feed_outbox", "feed_images"])
def test_interrupted_capture_publishes_each_message_exactly_once(
    spark, monkeypatch, warehouse, tmp_path, stops_at
):
    def run_capture(**branch_names):
        rows = [{"branch_id": key, "name": name} for key, name in branch_names.items()]
        warehouse.typed(BRANCHES).replace(
            spark.createDataFrame(rows, BRANCHES.schema).coalesce(1)
        )
        ChangeCapturePublisher(
            warehouse, f"{tmp_path}/feed", feed.FeedSettings(partitions=1)
        ).publish()

    def publish_or_fail(table, commit, schema, original_publish=Table._publish):
        if table.path.endswith(stops_at):
            raise InterruptedError
        original_publish(table, commit, schema)

    run_capture(A="x", B="x")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", publish_or_fail)
        run_capture(B="y", C="x")
    run_capture(B="y", C="x")
    messages = feed.read_feed(spark, f"{tmp_path}/feed").orderBy("offset_no").collect()
    assert [
        (row.offset_no, json.loads(row.msg_value)["__op"]) for row in messages
    ] == list(enumerate("rrduc"))


def test_capture_shuffles_new_rows_once_and_skips_unchanged_rows(
    spark, warehouse, tmp_path
):
    rng = Random(1)
    publisher = ChangeCapturePublisher(warehouse, f"{tmp_path}/feed")
    rows = [
        {"branch_id": f"B-{n}", "name": rng.randbytes(500).hex()} for n in range(4000)
    ]
    payload_bytes = sum(len(row["name"]) for row in rows)
    warehouse.typed(BRANCHES).replace(spark.createDataFrame(rows, BRANCHES.schema))
    assert 0 < measure_shuffle_bytes(spark, publisher.publish) < 1.5 * payload_bytes
    warehouse.typed(BRANCHES).replace(spark.createDataFrame(rows[1:], BRANCHES.schema))
    assert measure_shuffle_bytes(spark, publisher.publish) < 0.2 * payload_bytes
    offsets = defaultdict(list)
    for row in (
        feed.read_feed(spark, f"{tmp_path}/feed")
        .orderBy("sent_at", "msg_key")
        .collect()
    ):
        offsets[row.partition_no].append(row.offset_no)
    assert sum(map(len, offsets.values())) == len(rows) + 1
    assert all(
        partition_offsets == list(range(len(partition_offsets)))
        for partition_offsets in offsets.values()
    )
