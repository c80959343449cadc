"""Queries that train and apply the models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankloom.entities import (
    ACCOUNTS,
    CUSTOMERS,
    LOGINS,
    MERCHANTS,
    SANCTIONS,
    TRANSACTIONS,
)
from bankloom.plans.bank import BankDataset
from bankloom.plans.models import behaviour, categories, risk
from bankloom.plans.monitoring.alerts import get_alerted_customers
from bankloom.sources.warehouse import Warehouse


def _model_path(spark: SparkSession, out: str | None, name: str) -> str:
    return (Warehouse(spark, out) if out else Warehouse.temporary(spark)).new_model(
        name
    )


def predict_customer_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict each customer's probability of triggering an alert, for prioritizing reviews.

    The model is saved to the warehouse at ``out``.
    """
    bank = BankDataset(spark, data_dir)
    features = risk.build_customer_features(
        *bank.for_joining(CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOGINS, SANCTIONS)
    )
    model_path = _model_path(spark, out, "customer_alerts")
    return risk.score_alert_risk(
        features, get_alerted_customers(bank.change_events()), model_path
    )


def predict_declined_transactions(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-05-01",
    out: str | None = None,
) -> DataFrame:
    """Predict the decline probability of each transaction on or after ``cutoff``, training on earlier ones.

    The model is saved to the warehouse at ``out``.
    """
    features = risk.build_transaction_features(
        *BankDataset(spark, data_dir).for_joining(TRANSACTIONS, ACCOUNTS, MERCHANTS)
    )
    return risk.score_decline_risk(
        features, cutoff, _model_path(spark, out, "declined_transactions")
    )


def fill_merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's recorded category and the category predicted from its name and MCC."""
    return categories.predict_categories(BankDataset(spark, data_dir).typed(MERCHANTS))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by payment channel usage."""
    bank = BankDataset(spark, data_dir)
    return behaviour.assign_segments(
        behaviour.compute_channel_shares(bank.typed(TRANSACTIONS), bank.typed(ACCOUNTS))
    )


def score_unusual_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's active days by their deviation from the account's baseline."""
    tables = BankDataset(spark, data_dir).for_joining(TRANSACTIONS, ACCOUNTS, LOGINS)
    return behaviour.score_daily_anomalies(
        behaviour.compute_daily_account_metrics(*tables)
    )
