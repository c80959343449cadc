"""Unsupervised models: customer segmentation and anomaly detection on daily account activity."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from bankloom.functions.text import normalize_code
from bankloom.plans.bank import (
    FAILED_RESULTS,
    channel_code,
    is_known_code,
    payments,
    filter_known_timestamps,
)
from bankloom.plans.models.training import log_scale
from bankloom.session import run_in_parallel
from bankloom.sources.folders import materialize

CHANNEL_GROUPS = {
    "store_share": ("POS",),
    "remote_share": ("ONLINE", "P2P"),
    "cash_share": ("ATM", "CASH"),
    "bank_share": ("ACH", "WIRE"),
}
KMEANS_STARTS = 3

DAILY_METRICS = (
    "payment_count",
    "paid_amount",
    "received_amount",
    "cash_amount",
    "night_payments",
    "declines",
    "failed_logins",
)
NIGHT_END_HOUR = 6
# Prior weight, in days, used to shrink each account's baseline towards the bank-wide mean.
PRIOR_DAYS = 3
# Added to every variance, so that a single decline or night payment is not an outlier just because it is rare.
VARIANCE_FLOOR = 0.1


def compute_channel_shares(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each paying customer's ``payment_count`` and share of payments in each of ``CHANNEL_GROUPS``."""
    count_aggs = [
        count_if(channel_code().isin(*channels)).alias(name)
        for name, channels in CHANNEL_GROUPS.items()
    ]
    return (
        payments(transactions)
        .groupBy(col("src_account_id").alias("account_id"))
        .agg(count("*").alias("payments"), *count_aggs)
        .join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("payments").alias("payment_count"),
            *[(F.sum(name) / F.sum("payments")).alias(name) for name in CHANNEL_GROUPS],
        )
    )


def assign_segments(shares: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each customer's ``segment`` using k-means on the channel shares, keeping the best of several restarts."""
    shares = materialize(shares)
    if shares.isEmpty():
        return shares.withColumn("segment", lit(0))
    features = VectorAssembler(
        inputCols=list(CHANNEL_GROUPS), outputCol="features"
    ).transform(shares)
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.005, predictionCol="segment")
        for seed in range(KMEANS_STARTS)
    ]
    models = run_in_parallel(
        shares.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def compute_daily_account_metrics(
    transactions: DataFrame, accounts: DataFrame, logins: DataFrame
) -> DataFrame:
    """Compute ``DAILY_METRICS`` for each account and day with at least one transaction."""
    activity_date = col("ts").cast("date").alias("activity_date")
    is_outgoing = col("side") == 0
    is_declined = col("status").eqNullSafe("DECLINED")

    def sum_non_declined(condition: Column) -> Column:
        return F.sum(when(condition & ~is_declined, F.abs("amount")))

    daily_activity = (
        filter_known_timestamps(transactions)
        .select(
            "*",
            posexplode(array("src_account_id", "dst_account_id")).alias(
                "side", "account_id"
            ),
        )
        .filter(is_known_code("account_id"))
        .groupBy("account_id", activity_date)
        .agg(
            count_if(is_outgoing).alias("payment_count"),
            sum_non_declined(is_outgoing).alias("paid_amount"),
            sum_non_declined(~is_outgoing).alias("received_amount"),
            sum_non_declined(
                is_outgoing & channel_code().isin(*CHANNEL_GROUPS["cash_share"])
            ).alias("cash_amount"),
            count_if(is_outgoing & (hour("ts") < NIGHT_END_HOUR)).alias(
                "night_payments"
            ),
            count_if(is_outgoing & is_declined).alias("declines"),
        )
    )
    failed_logins = filter_known_timestamps(logins).filter(
        normalize_code("result").isin(*FAILED_RESULTS)
    )
    failed_logins = materialize(
        failed_logins.groupBy("customer_id", activity_date).agg(
            count("*").alias("failed_logins")
        )
    )
    return (
        daily_activity.join(
            accounts.select("account_id", "customer_id"), "account_id", "left"
        )
        .join(failed_logins, ["customer_id", "activity_date"], "left")
        .select("account_id", "activity_date", "customer_id", *DAILY_METRICS)
        .fillna(0)
    )


def score_daily_anomalies(daily_metrics: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` for each account and day, with the most anomalous metric as ``main_reason``.

    Each metric is compared, on a log scale, with a baseline from the account's other days. The score is the
    Mahalanobis distance of those residuals under their bank-wide covariance, so correlated metrics are not
    double-counted. Typical days score below 3.
    """
    daily_metrics = materialize(daily_metrics)
    global_means = (
        daily_metrics.agg(*[avg(log_scale(name)).alias(name) for name in DAILY_METRICS])
        .fillna(0)
        .first()
    )
    # Window partitions stay small: an account has at most one row per day, regardless of transaction volume.
    account_window = Window.partitionBy("account_id")

    def compute_residual(name: str) -> Column:
        other_days_sum = F.sum(log_scale(name)).over(account_window) - log_scale(name)
        baseline = (other_days_sum + PRIOR_DAYS * global_means[name]) / (
            count("*").over(account_window) - 1 + PRIOR_DAYS
        )
        return log_scale(name) - baseline

    residuals_df = materialize(
        daily_metrics.withColumns(
            {f"{name}_surprise": compute_residual(name) for name in DAILY_METRICS}
        )
    )
    residuals = [col(f"{name}_surprise") for name in DAILY_METRICS]
    moments = residuals_df.agg(
        *[coalesce(avg(a * b), lit(0.0)) for a in residuals for b in residuals]
    ).first()
    covariance = np.reshape(moments, (len(residuals), -1)) + VARIANCE_FLOOR * np.eye(
        len(residuals)
    )
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        reduce(add, [r * weight for r, weight in zip(residuals, row) if weight])
        for row in whitening_matrix
    ]
    reasons = [
        struct((value * value / variance).alias("size"), lit(name).alias("name"))
        for name, value, variance in zip(
            DAILY_METRICS, residuals, covariance.diagonal().tolist()
        )
    ]
    score = F.round(sqrt(reduce(add, [value**2 for value in whitened])), 4)
    return residuals_df.select(
        *daily_metrics.columns,
        score.alias("score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )
