"""Tests for the cleaning jobs: quarantine, strict mode, upserts, reruns and restarts."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from bankloom.entities import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DEVICES,
    ENTITIES,
    GEOS,
    MERCHANTS,
    TRANSACTIONS,
)
from bankloom.operators.columns import SchemaError
from bankloom.plans.bank import BankDataset, is_large
from bankloom.plans.cleaning import jobs, sql
from bankloom.plans.cleaning.rows import Cleaning
from bankloom.plans.reporting import queries as reports
from bankloom.plans.reporting.sql import CUSTOMER_OVERVIEW
from bankloom.sources.tables import KeyedTable
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shuffles import measure_shuffle_bytes


@pytest.fixture
def raw(spark):
    def make_raw_df(entity, *records, day=1):
        lineage = {"ingest_ts": datetime(2024, 1, day), "source_file": "in.csv"}
        rows = [
            {**lineage, "rownum_in_file": row_num, **record}
            for row_num, record in enumerate(records, start=1)
        ]
        return spark.createDataFrame(rows, entity.raw_schema)

    return make_raw_df


def reasons(warehouse, entity) -> dict[int, list[str]]:
    return dict(
        warehouse.rejected(entity).read().select("rownum_in_file", "reasons").collect()
    )


def test_customers_merge_before_length_checks_and_orphan_accounts_are_rejected(
    warehouse, raw
):
    customers_df = raw(
        CUSTOMERS,
        {"customer_id": "c-1", "name": "never seen", "zip": "1.0"},
        {"customer_id": " c-1", "name": " ", "zip": "02134"},
        {
            "customer_id": "C-1",
            "name": "ann  o'neil",
            "email": "ann@example.test",
            "zip": "9",
        },
        {"customer_id": "C-2", "city": "x" * 61, "zip": "9"},
        {"customer_id": "C-2", "city": "Short", "zip": "9"},
        {"customer_id": " "},
    )
    typed_df = jobs.clean_entity(customers_df, CUSTOMERS, warehouse)
    assert typed_df.select("customer_id", "name", "email", "zip").collect() == [
        ("C-1", "Ann O'Neil", "none", 2134)
    ]
    assert reasons(warehouse, CUSTOMERS) == {
        1: ["zip:bad_number"],
        4: ["city:too_long"],
    }

    accounts_df = raw(
        ACCOUNTS,
        {"account_id": "A-1", "customer_id": "c-1 "},
        {"account_id": "A-1", "customer_id": "C-2"},
        {"customer_id": "C-1", "balance": "$5"},
    )
    typed_df = jobs.clean_entity(accounts_df, ACCOUNTS, warehouse)
    assert typed_df.collect() == [
        ("A-1", "C-1", "None", 0, None, None, datetime(1970, 1, 1), "NONE")
    ]
    assert reasons(warehouse, ACCOUNTS) == {
        2: ["customer_id:unknown_parent"],
        3: ["account_id:missing", "balance:bad_number"],
    }


def test_later_geo_record_does_not_replace_rejected_first_record(warehouse, raw):
    geos_df = raw(
        GEOS,
        {"geo_id": "G-1"},
        {"geo_id": "G-1", "ip": "10.0.0.1"},
        {"geo_id": "G-2", "ip": "x", "lat": "1,5"},
    )
    assert jobs.clean_entity(geos_df, GEOS, warehouse).select(
        "geo_id", "lat"
    ).collect() == [("G-2", None)]
    assert reasons(warehouse, GEOS) == {1: ["ip:missing"]}


def test_strict_mode_fails_before_writing(warehouse, raw):
    valid = {"branch_id": "B-1", "name": "main"}
    invalid = {"branch_id": "B-1", "name": "main", "state": "NY "}
    with pytest.raises(jobs.RejectedRowsError, match="row 1 of in.csv.*state:too_long"):
        jobs.clean_entity(
            raw(BRANCHES, invalid, valid), BRANCHES, warehouse, strict=True
        )
    assert not warehouse.typed(BRANCHES).exists()
    assert (
        jobs.clean_entity(
            raw(BRANCHES, valid), BRANCHES, warehouse, strict=True
        ).count()
        == 1
    )


def test_missing_raw_column_raises_schema_error(warehouse, raw):
    with pytest.raises(SchemaError, match="city"):
        jobs.clean_entity(raw(BRANCHES).drop("city"), BRANCHES, warehouse)


def test_second_load_upserts_and_rerun_is_idempotent(warehouse, raw):
    first_df = raw(
        MERCHANTS,
        {"merchant_id": "M-1", "name": "a", "mcc": "5411"},
        {"merchant_id": "M-2", "name": "b"},
    )
    second_df = raw(
        MERCHANTS, {"merchant_id": "M-1", "name": "c"}, {"merchant_id": "M-3"}, day=2
    )
    for batch_df in (first_df, second_df, second_df):
        typed_df = jobs.clean_entity(batch_df, MERCHANTS, warehouse)
    assert_same_rows(
        typed_df.select("merchant_id", "name", "mcc").collect(),
        [("M-1", "C", None), ("M-2", "B", None)],
    )
    assert warehouse.rejected(MERCHANTS).read().count() == 1


def test_merge_fails_on_duplicate_key_in_target_table(warehouse, raw):
    branches_df = raw(BRANCHES, {"branch_id": "B-1", "name": "main"})
    warehouse.typed(BRANCHES).append(
        jobs.clean_entity(branches_df, BRANCHES, warehouse)
    )
    with pytest.raises(jobs.DuplicateKeyError, match="B-1"):
        jobs.merge_increment(branches_df, BRANCHES, warehouse)


def test_interrupted_run_resumes_without_rewriting_completed_tables(
    spark, monkeypatch, warehouse, odd_dir
):
    original_upsert = KeyedTable.upsert

    def fail_on_accounts(table, df, label):
        if table.path == warehouse.typed(ACCOUNTS).path:
            raise InterruptedError
        original_upsert(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_accounts)
        jobs.clean_all(spark, odd_dir, warehouse.root, run_id="nightly")
    committed_dirs = warehouse.typed(CUSTOMERS).folders()
    report_df = jobs.clean_all(spark, odd_dir, warehouse.root, run_id="nightly")
    assert_matches_sql(report_df, sql.CLEAN_ALL_ENTITIES, odd_dir)
    assert warehouse.typed(CUSTOMERS).folders() == committed_dirs
    for name, entity in ENTITIES.items():
        assert_matches_sql(
            warehouse.typed(entity).read(), sql.TYPED_TABLE_QUERIES[name], odd_dir
        )
    assert_matches_sql(
        reports.customer_overview(spark, warehouse.root), CUSTOMER_OVERVIEW, odd_dir
    )


@pytest.mark.parametrize(
    ("key", "shuffles"),
    [("id", 1), ("if(id % 3 = 0, 0, id)", 2)],
    ids=["even", "one busy key"],
)
def test_rows_are_shuffled_once_unless_skewed_key_needs_pre_aggregation(
    spark, key, shuffles
):
    lineage = [
        "TIMESTAMP_NTZ '2024-01-01' AS ingest_ts",
        "'in.csv' AS source_file",
        "id AS rownum_in_file",
    ]
    values = [
        f"string({key}) AS device_id",
        "'f' AS fingerprint",
        "string(id % 7) AS os",
        "'m' AS model",
    ]
    typed_df = Cleaning(
        spark.range(30_000).selectExpr(*lineage, *values), DEVICES
    ).typed
    assert (
        typed_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    assert typed_df.filter("device_id = '0'").first().os == (
        "0" if shuffles == 1 else "4"
    )


def test_predicate_pushdown_does_not_return_superseded_versions(spark, warehouse, raw):
    amounts = [
        ("T-1", "9000"),
        ("T-1", "5"),
        ("T-2", "5"),
        (" t-2", "9000"),
        ("T-3", "5"),
    ]
    warehouse.raw(TRANSACTIONS).append(
        raw(TRANSACTIONS, *[{"txn_id": key, "amount": a} for key, a in amounts])
    )
    large_txns_df = BankDataset(spark, warehouse.root).typed_where(
        TRANSACTIONS, is_large()
    )
    assert [row.txn_id for row in large_txns_df.collect()] == ["T-2"]


@pytest.mark.parametrize(
    "entity", [TRANSACTIONS, CUSTOMERS], ids=lambda entity: entity.name
)
def test_raw_table_is_scanned_once(spark, warehouse, raw, entity):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    raw_df = raw(
        entity, {entity.key: "K-1", "zip": "1"}, {entity.key: "K-2", "amount": "1e99"}
    )
    assert (
        jobs.clean_entity(
            raw_df.mapInArrow(count_rows, raw_df.schema), entity, warehouse
        ).count()
        == 1
    )
    assert (scanned_rows.value, list(reasons(warehouse, entity))) == (2, [2])


def test_backfill_with_extra_timestamp_formats_is_idempotent(spark, warehouse, raw):
    timestamps = {
        "T-1": "3/4/24 1:30 pm",
        "T-2": "2024-03-04",
        "T-3": "never",
        "T-4": "240310",
    }
    for entity in ENTITIES.values():
        warehouse.raw(entity).ensure(entity.raw_schema)
    warehouse.raw(TRANSACTIONS).append(
        raw(
            TRANSACTIONS, *[{"txn_id": key, "ts": ts} for key, ts in timestamps.items()]
        )
    )
    jobs.clean_all(spark, warehouse.root, warehouse.root, names=sql.TIME_COLUMNS)
    epoch = datetime(1970, 1, 1)
    unparsed = [("T-3", epoch, epoch, False, True)]
    newly_parsed = {"T-1": datetime(2024, 3, 4, 13, 30), "T-4": datetime(2024, 3, 10)}
    backfilled = [(key, epoch, ts, True, False) for key, ts in newly_parsed.items()]
    for expected in (unparsed + backfilled, unparsed):
        report_df = jobs.backfill_timestamps(
            spark, warehouse.root, warehouse.root, ["yyMMdd", "M/d/yy h:mm a"]
        )
        assert_same_rows(report_df.drop("entity").collect(), expected)
    assert ("transactions", 4, 1) in warehouse.output("time_fallbacks").read().collect()


def test_backfill_does_not_shuffle_unchanged_rows(spark, monkeypatch, warehouse, raw):
    monkeypatch.setattr("bankloom.plans.cleaning.rows.MIN_BYTES_TO_SIFT", 100_000)
    rng = Random(1)
    records = [
        {"txn_id": f"T-{n}", "ts": "2024-03-04", "status": rng.randbytes(60).hex()}
        for n in range(5000)
    ]
    for entity in ENTITIES.values():
        warehouse.raw(entity).ensure(entity.raw_schema)
    warehouse.raw(TRANSACTIONS).append(
        raw(TRANSACTIONS, *records, {"txn_id": "T-1", "ts": "240310"}, records[1])
    )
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

    assert 0 < measure_shuffle_bytes(spark, run_backfill) < 120 * len(records)
    assert warehouse.typed(TRANSACTIONS).read().count() == len(records)
