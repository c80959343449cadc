"""Denormalized and history tables. Pass materialized typed tables as inputs so that AQE can split skewed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from bankloom.entities import LINEAGE_COLUMNS
from bankloom.functions.text import normalize_code
from bankloom.functions.times import seconds_between
from bankloom.operators.dedupe import last_row_by_key
from bankloom.operators.ordered import (
    lead_value,
    lag_value,
    row_number,
    with_window_columns,
)
from bankloom.operators.temporal import as_of_join
from bankloom.plans.bank import filter_successful_logins, filter_known_timestamps
from bankloom.session import run_in_parallel
from bankloom.sources.folders import materialize

TRACKED_ACCOUNT_COLUMNS = ("customer_id", "balance", "status", "branch_id")


def join_transaction_dimensions(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    branches: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Left join transactions to their payer, payee, payer's branch and merchant. Unmatched keys yield nulls."""
    payer_dim = (
        accounts.join(
            customers.select("customer_id", "kyc_status"), "customer_id", "left"
        )
        .join(branches.select("branch_id", "name"), "branch_id", "left")
        .select("account_id", "customer_id", "kyc_status", "name")
        .toDF("src_account_id", "src_customer_id", "src_kyc_status", "src_branch_name")
    )
    payee_dim = accounts.selectExpr(
        "account_id AS dst_account_id", "customer_id AS dst_customer_id"
    )
    merchant_dim = merchants.selectExpr(
        "merchant_id", "name AS merchant_name", "category AS merchant_category"
    )
    join_keys = ["src_account_id", "dst_account_id", "merchant_id"]
    enriched = transactions.select("txn_id", "ts", "amount", "status", *join_keys)
    for join_key, dimension in zip(join_keys, (payer_dim, payee_dim, merchant_dim)):
        enriched = enriched.join(dimension, join_key, "left").drop(join_key)
    return enriched


def with_latest_login(
    transactions: DataFrame,
    accounts: DataFrame,
    logins: DataFrame,
    devices: DataFrame,
    geos: DataFrame,
) -> DataFrame:
    """As-of join transactions with known timestamps to the payer's latest successful login, with device OS and city."""
    payers = accounts.selectExpr("account_id AS src_account_id", "customer_id")
    payer_txns = (
        filter_known_timestamps(transactions)
        .join(payers, "src_account_id", "left")
        .select("txn_id", "customer_id", "ts")
    )
    successful_logins = (
        filter_successful_logins(filter_known_timestamps(logins))
        .join(devices.select("device_id", "os"), "device_id", "left")
        .join(geos.select("geo_id", "city"), "geo_id", "left")
        .select("customer_id", "ts", "login_id", "os", "city")
    )
    payer_txns, successful_logins = run_in_parallel(
        payer_txns.sparkSession, materialize, [payer_txns, successful_logins]
    )
    joined = as_of_join(
        payer_txns,
        successful_logins,
        "customer_id",
        "ts",
        "ts",
        "login",
        ties=["login_id"],
    )
    return joined.select(
        "txn_id",
        "customer_id",
        "login.login_id",
        seconds_between("login.ts", "ts").alias("seconds_since"),
        col("login.os").alias("device_os"),
        col("login.city").alias("login_city"),
    )


def build_account_scd2(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 account history from valid raw rows, with ``valid_from`` and an exclusive ``valid_to``.

    A new version starts whenever a tracked column differs from the account's previous load.
    """
    df = versions.select("account_id", *LINEAGE_COLUMNS, *TRACKED_ACCOUNT_COLUMNS)
    df = df.withColumn("status", normalize_code("status"))
    latest_per_load = last_row_by_key(
        df, ["account_id", "ingest_ts"], ["source_file", "rownum_in_file"]
    )
    states = latest_per_load.select(
        "account_id", struct(*TRACKED_ACCOUNT_COLUMNS).alias("state"), "ingest_ts"
    )
    with_previous = with_window_columns(
        materialize(states), ["account_id"], ["ingest_ts"], before=lag_value("state")
    )
    changed = materialize(
        with_previous.filter(~col("state").eqNullSafe(col("before"))).drop("before")
    )
    history = with_window_columns(
        changed,
        ["account_id"],
        ["ingest_ts"],
        version_no=row_number(),
        valid_to=lead_value("ingest_ts"),
    )
    return history.select(
        "account_id",
        col("version_no").cast("int"),
        "state.*",
        col("ingest_ts").alias("valid_from"),
        "valid_to",
    )
