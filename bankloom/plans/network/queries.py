"""Network analysis queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankloom.entities import ACCOUNTS, CUSTOMERS, LOGINS, SANCTIONS, TRANSACTIONS
from bankloom.plans.bank import BankDataset, is_large, extract_transfers
from bankloom.plans.monitoring.alerts import get_alerted_customers
from bankloom.plans.monitoring.screening import find_sanctioned_accounts
from bankloom.plans.network import identities, money_flows


def _load_large_transfers(bank: BankDataset) -> DataFrame:
    return extract_transfers(bank.typed_where(TRANSACTIONS, is_large()))


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked by a shared email address or phone number."""
    return identities.find_identity_groups(
        BankDataset(spark, data_dir).stored(CUSTOMERS)
    )


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers who log in from the same devices."""
    return identities.find_device_rings(BankDataset(spark, data_dir).typed(LOGINS))


def rank_accounts_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by amount-weighted PageRank on the transfer graph."""
    return money_flows.compute_weighted_pagerank(
        extract_transfers(BankDataset(spark, data_dir).typed(TRANSACTIONS))
    )


def watch_list_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of hops from a watch-listed customer's account to each reachable account."""
    transactions, *screening_tables = BankDataset(spark, data_dir).for_joining(
        TRANSACTIONS, ACCOUNTS, CUSTOMERS, SANCTIONS
    )
    return money_flows.compute_exposure_hops(
        extract_transfers(transactions), find_sanctioned_accounts(*screening_tables)
    )


def trace_funds_from_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that alerted customers' funds could reach via large transfers, with earliest arrival times."""
    bank = BankDataset(spark, data_dir)
    origins = bank.typed(ACCOUNTS).join(
        get_alerted_customers(bank.change_events()), "customer_id", "left_semi"
    )
    return money_flows.compute_earliest_arrivals(_load_large_transfers(bank), origins)


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large transfers that return to their sender through up to three other accounts within three days."""
    return money_flows.find_round_trips(
        _load_large_transfers(BankDataset(spark, data_dir))
    )


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into communities that mostly transfer money among themselves."""
    return money_flows.detect_account_communities(
        extract_transfers(BankDataset(spark, data_dir).typed(TRANSACTIONS))
    )
