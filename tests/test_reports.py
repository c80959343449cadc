"""Test reports on inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from bankloom.entities import ACCOUNTS, BRANCHES, CUSTOMERS, TRANSACTIONS
from bankloom.plans.bank import BankDataset
from bankloom.plans.monitoring.queries import large_transfers_to_new_payees
from bankloom.plans.quality.cleaning_audits import summarize_rejections
from bankloom.plans.quality.raw_checks import detect_load_anomalies
from bankloom.plans.reporting.queries import branch_month_end_balances


@pytest.fixture
def land(spark, warehouse):
    """Return a function that appends raw records, each given as an ingest date followed by values for ``columns``."""

    def append_raw_records(entity, columns, *records):
        rows = [
            {
                "ingest_ts": datetime.fromisoformat(ingest_date),
                "source_file": "in.csv",
                "rownum_in_file": row_number,
            }
            | dict(zip(columns.split(), values))
            for row_number, (ingest_date, *values) in enumerate(records, start=1)
        ]
        warehouse.raw(entity).append(spark.createDataFrame(rows, entity.raw_schema))
        return warehouse.raw(entity).read()

    return append_raw_records


def test_month_end_balances_are_forward_filled(spark, warehouse, land):
    land(CUSTOMERS, "customer_id zip", ("2024-01-01", "C-1", "1"))
    land(
        ACCOUNTS,
        "account_id customer_id branch_id balance",
        ("2024-01-31", "A-1", "C-1", "B-1", "10"),
        ("2024-01-31", "A-2", "C-1", "B-1", "5"),
        ("2024-03-01", "A-2", "C-1", "B-2", "7"),
        ("2024-04-09", "A-3", "C-1", "B-3", "1"),
    )
    assert sorted(branch_month_end_balances(spark, warehouse.root).collect()) == [
        ("B-1", date(2024, 1, 31), 2, 15, 15),
        ("B-1", date(2024, 2, 29), 2, 15, 0),
        ("B-1", date(2024, 3, 31), 1, 10, -5),
        ("B-1", date(2024, 4, 30), 1, 10, 0),
        ("B-2", date(2024, 3, 31), 1, 7, 7),
        ("B-2", date(2024, 4, 30), 1, 7, 0),
        ("B-3", date(2024, 4, 30), 1, 1, 1),
    ]


def test_detects_late_loads_and_volume_anomalies(land):
    daily_counts = {1: 4, 2: 4, 3: 4, 4: 2, 5: 8, 6: 5, 9: 4}
    raw_df = land(
        BRANCHES,
        "",
        *[
            (f"2024-01-0{day}",)
            for day, count in daily_counts.items()
            for _ in range(count)
        ],
    )
    verdicts = [
        row.verdict
        for row in detect_load_anomalies(raw_df).orderBy("ingest_date").collect()
    ]
    assert verdicts == ["normal", "normal", "normal", "low", "high", "normal", "late"]


def test_lost_keys_counts_only_keys_without_valid_rows(spark, warehouse, land):
    records = [("B-1", None), ("B-1", "Main"), ("B-2", None), ("B-2", None)]
    land(BRANCHES, "branch_id name", *[("2024-01-01", *record) for record in records])
    (summary,) = summarize_rejections(
        BankDataset(spark, warehouse.root).cleaning(BRANCHES)
    ).collect()
    assert (summary.rejected_rows, summary.lost_keys) == (3, 1)


def test_flags_only_unusually_large_first_transfer_to_payee(spark, warehouse, land):
    transfers = [
        ("B", "10"),
        ("B", "20"),
        ("B", "30"),
        ("B", "5000"),
        ("C", "6000"),
        ("D", "12000"),
        ("D", "90000"),
    ]
    records = [
        ("2024-02-01", f"T-{n}", "A", *transfer, f"2024-01-0{n}", "POSTED")
        for n, transfer in enumerate(transfers, start=1)
    ]
    land(
        TRANSACTIONS, "txn_id src_account_id dst_account_id amount ts status", *records
    )
    flagged_df = large_transfers_to_new_payees(spark, warehouse.root).select(
        "txn_id", "earlier_count", "earlier_amount"
    )
    assert flagged_df.collect() == [("T-6", 5, 11060)]
