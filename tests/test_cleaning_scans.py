"""Tests that a backfill limits scans of its cleaned rows and resolves them only once."""

from __future__ import annotations

from datetime import datetime

import pytest

from bankloom.entities import ACCOUNTS, CUSTOMERS, ENTITIES, TRANSACTIONS
from bankloom.plans.cleaning import jobs, rows, sql
from bankloom.sources.dataset import Dataset
from tests.comparison import assert_same_rows
from tests.shuffles import measure_shuffle_bytes
from tests.stages import count_scanned_rows


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(rows, "MIN_BYTES_TO_SIFT", 0)


def raw(spark, entity, *records):
    lineage = {"ingest_ts": datetime(2024, 1, 1), "source_file": "in.csv"}
    raw_rows = [
        {**lineage, "rownum_in_file": row_num, **record}
        for row_num, record in enumerate(records, start=1)
    ]
    return spark.createDataFrame(raw_rows, entity.raw_schema).coalesce(1)


def test_backfill_avoids_full_scan_for_rejected_rows(spark, warehouse):
    edge_cases = [
        {"txn_id": None},
        {"txn_id": " "},
        {"txn_id": "T-1", "ts": "240310"},
        {"txn_id": "T-2", "amount": "1e99"},
    ]
    records = [
        *[{"txn_id": f"T-{n}", "ts": "2024-03-04"} for n in range(5000)],
        *edge_cases,
    ]
    for entity in ENTITIES.values():
        warehouse.raw(entity).ensure(entity.raw_schema)
    warehouse.raw(TRANSACTIONS).append(raw(spark, TRANSACTIONS, *records))
    jobs.clean_all(spark, warehouse.root, warehouse.root, names=sql.TIME_COLUMNS)

    def run_backfill():
        report = jobs.backfill_timestamps(
            spark, warehouse.root, warehouse.root, ["yyMMdd"]
        ).collect()
        assert report == [
            (
                "transactions",
                "T-1",
                datetime(1970, 1, 1),
                datetime(2024, 3, 10),
                True,
                False,
            )
        ]

    assert 0 < count_scanned_rows(spark, run_backfill) < 9.1 * len(records)
    assert sorted(
        row.rownum_in_file for row in warehouse.rejected(TRANSACTIONS).read().collect()
    ) == [5001, 5002, 5004]


def test_stored_cleaning_matches_checked_cleaning_for_typed_and_rejected_rows(
    spark, odd_dir
):
    raw_df = Dataset(spark, odd_dir).raw(TRANSACTIONS)
    stored = rows.StoredCleaning(
        raw_df.union(raw_df.filter("rownum_in_file % 2 = 0")), TRANSACTIONS
    )
    baseline = rows.CheckedCleaning(stored.all_rows, TRANSACTIONS)
    assert_same_rows(stored.rejected.collect(), baseline.rejected.collect())
    assert_same_rows(stored.stored_typed.collect(), baseline.typed.collect())


def test_accounts_are_joined_once_per_upsert_and_released_from_quarantine(
    spark, warehouse
):
    def checked_upsert(table, typed_df, label):
        assert measure_shuffle_bytes(spark, typed_df.collect) == 0
        table.upsert_differences(typed_df, label)

    accounts = [
        {"account_id": key, "customer_id": owner}
        for key, owner in [("A-1", "C-1"), ("A-2", "C-2")]
    ]
    warehouse.raw(ACCOUNTS).append(raw(spark, ACCOUNTS, *accounts, {}))
    for customer_id, quarantined in [("C-1", [2, 3]), ("C-2", [3])]:
        warehouse.typed(CUSTOMERS).append(
            spark.createDataFrame([{"customer_id": customer_id}], CUSTOMERS.schema)
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("bankloom.session.MAX_CONCURRENT_JOBS", 1)
            jobs.clean_all(
                spark,
                warehouse.root,
                warehouse.root,
                names=[ACCOUNTS.name],
                upsert=checked_upsert,
            )
        assert (
            sorted(
                row.rownum_in_file
                for row in warehouse.rejected(ACCOUNTS).read().collect()
            )
            == quarantined
        )
    assert warehouse.typed(ACCOUNTS).read().count() == 2
