"""Approximate aggregation queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankloom.entities import TRANSACTIONS
from bankloom.plans.bank import BankDataset
from bankloom.plans.estimates import sketches


def approx_merchant_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying accounts per merchant, by month and overall."""
    return sketches.estimate_distinct_payers(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per channel and month, for setting monitoring thresholds."""
    return sketches.estimate_amount_quantiles(
        BankDataset(spark, data_dir).typed(TRANSACTIONS)
    )


def approx_heaviest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts and merchants in the raw transactions."""
    raw_df = BankDataset(spark, data_dir).raw(TRANSACTIONS)
    return sketches.find_heavy_hitters(
        raw_df, ["src_account_id", "dst_account_id", "merchant_id"]
    )


def approx_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a source change and the publication of its message."""
    return sketches.estimate_publish_lag(BankDataset(spark, data_dir).feed_messages())
