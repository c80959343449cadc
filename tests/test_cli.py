"""End-to-end CLI tests, from input files to a report and from change events to a replica."""

from __future__ import annotations

import pytest

from bankloom.cli import EXIT_FEED_EMPTY, EXIT_ROWS_REJECTED, main
from bankloom.entities import ACCOUNTS
from tests.comparison import assert_same_rows


@pytest.fixture
def files(tmp_path):
    def write_csv_files(day, **contents):
        for name, text in contents.items():
            (tmp_path / f"{name}{day}.csv").write_text(text)
        return [f"{name}={tmp_path}/{name}{day}.csv" for name in contents]

    return write_csv_files


def test_ingests_files_and_writes_report(warehouse, files, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    header = "account_id,customer_id,balance"
    day1_files = files(
        1,
        customers="customer_id,zip\nc-1,7\nc-2,none",
        accounts=f"{header}\na-1,c-1,5\na-2,c-1,1",
    )
    clean_args = ["clean", *warehouse_args, "--entities", "accounts", "customers"]
    assert main(["land", *warehouse_args, *day1_files]) == 0
    assert main([*clean_args, "--strict"]) == EXIT_ROWS_REJECTED
    assert "zip:bad_number" in capsys.readouterr().err
    assert main(clean_args) == 0
    assert (
        main(["daily", *warehouse_args, *files(2, accounts=f"{header}\na-2,c-1,2.5")])
        == 0
    )
    assert (
        main(
            [
                "query",
                "branch_month_end_balances",
                "--data",
                warehouse.root,
                "--out",
                warehouse.root,
            ]
        )
        == 0
    )
    latest = max(warehouse.output("branch_month_end_balances").read().collect())
    assert (latest.account_count, latest.total_balance) == (2, 7.5)


def test_publishes_change_events_and_builds_replica(warehouse, sample_dir, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root]
    feed_dir = str(tmp_path / "feed")
    assert (
        main(
            [
                "publish",
                *warehouse_args,
                f"{sample_dir}/change_events.parquet",
                feed_dir,
            ]
        )
        == 0
    )
    assert main(["check-feed", feed_dir]) == 0
    assert main(["check-feed", feed_dir, "--topics", "unheard.of"]) == EXIT_FEED_EMPTY
    assert main(["follow", "account-replica", feed_dir, *warehouse_args]) == 0
    assert warehouse.keyed_output("account_replica", ["account_id"]).read().count() > 0


def test_list_command_and_invalid_arguments(capsys):
    assert main(["list"]) == 0
    assert "clean_customers" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["land", "--warehouse", "w", "planets=p.csv"])


def test_typed_tables_round_trip_through_cdc_feed(warehouse, files, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root]
    header = "account_id,customer_id,balance,opened_at"
    feed_args = [
        str(tmp_path / "feed"),
        "--prefix",
        "bank",
        "--schema",
        "CORE",
        "--tables",
        "ACCOUNTS",
    ]
    daily_files = [
        files(
            1,
            customers="customer_id,zip\nc-1,7",
            accounts=f"{header}\na-1,c-1,5,3/4/2024 13:30\na-2,c-2,1",
        ),
        files(
            2,
            customers="customer_id,zip\nc-2,7",
            accounts=f"{header}\na-1,c-1,2.5,20240305",
        ),
    ]
    for expected_count, file_args in enumerate(daily_files, start=1):
        assert main(["land", *warehouse_args, *file_args]) == 0
        assert main(["keep-clean", *warehouse_args, "accounts"]) == 0
        assert main(["capture", *warehouse_args, *feed_args]) == 0
        assert main(["follow", *warehouse_args, "account-replica", *feed_args]) == 0
        replica = (
            warehouse.keyed_output("account_replica", ["account_id"])
            .read()
            .select(ACCOUNTS.columns)
            .collect()
        )
        assert_same_rows(replica, warehouse.typed(ACCOUNTS).read().collect())
        assert len(replica) == expected_count
    assert main(["check-feed", *feed_args]) == 0
