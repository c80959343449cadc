"""Reporting queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankloom.entities import (
    ACCOUNTS,
    BRANCHES,
    CUSTOMERS,
    DEVICES,
    GEOS,
    LOGINS,
    MERCHANTS,
    TRANSACTIONS,
)
from bankloom.plans.bank import BankDataset
from bankloom.plans.reporting import extracts, summaries, wide_tables
from bankloom.sources.warehouse import Warehouse


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized transaction table with customer, branch and merchant attributes."""
    tables = BankDataset(spark, data_dir).for_joining(
        TRANSACTIONS, ACCOUNTS, CUSTOMERS, BRANCHES, MERCHANTS
    )
    return Warehouse.temporary(spark).save(
        "enriched_transactions", wide_tables.join_transaction_dimensions(*tables)
    )


def login_before_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the payer's latest successful login as of that time, with device and location."""
    tables = BankDataset(spark, data_dir).for_joining(
        TRANSACTIONS, ACCOUNTS, LOGINS, DEVICES, GEOS
    )
    return wide_tables.with_latest_login(*tables)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 account history, preserving the versions that the upsert overwrites."""
    history = wide_tables.build_account_scd2(
        BankDataset(spark, data_dir).cleaning(ACCOUNTS).versions
    )
    return Warehouse.temporary(spark).save("account_history", history)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer across accounts, payments and logins."""
    return summaries.summarize_customers(
        *BankDataset(spark, data_dir).for_joining(
            CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOGINS
        )
    )


def daily_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily inflows and outflows per account, with a running net total."""
    return summaries.compute_daily_flows(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def merchant_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by month and merchant category, with subtotals and the top merchant."""
    bank = BankDataset(spark, data_dir)
    return summaries.summarize_spend_by_category(
        bank.typed(TRANSACTIONS), bank.stored(MERCHANTS)
    )


def branch_kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposits per branch, including the amount held by customers who are not KYC-verified."""
    return summaries.summarize_deposits_by_branch(
        *BankDataset(spark, data_dir).for_joining(BRANCHES, ACCOUNTS, CUSTOMERS)
    )


def branch_month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's account count and deposits as of each month end."""
    return summaries.compute_month_end_deposits(
        wide_tables.build_account_scd2(
            BankDataset(spark, data_dir).cleaning(ACCOUNTS).versions
        )
    )


def export_customers_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers sorted by key and return each customer's position in the export."""
    target = Warehouse.temporary(spark).output("customers_sorted")
    exported = extracts.export_sorted(
        BankDataset(spark, data_dir).typed(CUSTOMERS), CUSTOMERS.key, target
    )
    return exported.select("customer_id", "name", "position")


def audit_sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of transactions, stratified by channel and month."""
    return extracts.stratified_sample(BankDataset(spark, data_dir).stored(TRANSACTIONS))
