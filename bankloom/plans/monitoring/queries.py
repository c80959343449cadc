"""Entry points that run the monitoring checks on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankloom.entities import ACCOUNTS, CUSTOMERS, GEOS, LOGINS, SANCTIONS, TRANSACTIONS
from bankloom.plans.bank import BankDataset, channel_code
from bankloom.plans.monitoring import (
    alerts,
    login_rules,
    payment_rules,
    raising,
    screening,
)
from bankloom.plans.reporting.wide_tables import build_account_scd2
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card payments that were probably charged twice under different transaction IDs."""
    return payment_rules.find_double_charges(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def dormant_account_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that resume payments after at least 60 idle days, with their first-week outflow."""
    return payment_rules.find_dormant_reactivations(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def split_cash_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cash payments that were split to stay under the reporting limit (structuring)."""
    return payment_rules.find_cash_structuring(
        BankDataset(spark, data_dir).typed_where(TRANSACTIONS, channel_code() == "CASH")
    )


def rapid_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large incoming transfers that are forwarded within 24 hours."""
    return payment_rules.find_pass_through(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def large_transfers_to_new_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large transfers to first-time payees, a pattern typical of scam victims."""
    return payment_rules.find_new_payee_transfers(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def unusual_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above their account's median amount."""
    return payment_rules.find_unusual_amounts(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def payments_from_blocked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made while the source account was known to be frozen or closed."""
    bank = BankDataset(spark, data_dir)
    history = materialize(build_account_scd2(bank.cleaning(ACCOUNTS).versions))
    return payment_rules.find_blocked_payments(bank.typed(TRANSACTIONS), history)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive logins by a customer whose locations imply travel faster than a commercial flight."""
    bank = BankDataset(spark, data_dir)
    return login_rules.find_impossible_travel(bank.typed(LOGINS), bank.stored(GEOS))


def success_after_failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely account takeovers: successful logins right after a burst of failures."""
    return login_rules.find_account_takeovers(
        BankDataset(spark, data_dir).typed(LOGINS)
    )


def screen_customers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose cleaned name exactly matches a watchlist entry."""
    bank = BankDataset(spark, data_dir)
    return screening.find_exact_matches(bank.typed(CUSTOMERS), bank.typed(SANCTIONS))


def screen_customers_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose name matches a watchlist entry, allowing two edits and a different word order."""
    return screening.find_fuzzy_matches(
        *BankDataset(spark, data_dir).for_joining(CUSTOMERS, SANCTIONS)
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers registered twice under different IDs, with nearly the same name and address."""
    return screening.find_near_duplicates(
        BankDataset(spark, data_dir).stored(CUSTOMERS)
    )


def alert_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the current alerts into cases and rank them for investigators."""
    return alerts.rank_cases(
        alerts.get_current_alerts(BankDataset(spark, data_dir).change_events())
    )


def raise_customer_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate screening and detection findings into one alert per customer and reason.

    The alerts and their evidence are written to the warehouse at ``out``, or to a temporary one if omitted.
    """
    bank = BankDataset(spark, data_dir)
    warehouse = Warehouse(spark, out) if out else Warehouse.temporary(spark)
    return raising.raise_alerts(
        bank, alerts.get_current_alerts(bank.change_events()), warehouse
    )
