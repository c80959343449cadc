"""Risk models that predict customer alerts and transaction declines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    hour,
    lit,
    posexplode,
    when,
)

from bankloom.functions.text import normalize_code
from bankloom.functions.times import time_literal
from bankloom.plans.bank import (
    FAILED_RESULTS,
    channel_code,
    is_large,
    filter_known_timestamps,
)
from bankloom.plans.models.training import (
    cross_val_predict,
    fit_risk_model,
    log_scale,
    with_risk_score,
)
from bankloom.sources.folders import materialize


def build_customer_features(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    logins: DataFrame,
    sanctions: DataFrame,
) -> DataFrame:
    """Build KYC, sanctions, transaction and login features, one row per customer, including inactive customers."""
    is_outgoing = col("side") == 0
    channel = channel_code()
    txn_aggs = {
        "payments": count_if(is_outgoing),
        "large_out": count_if(is_large() & is_outgoing),
        "large_in": count_if(is_large() & ~is_outgoing),
        "wires": count_if(channel == "WIRE"),
        "cash_amount": F.sum(when(channel == "CASH", col("amount"))),
        "declines": count_if(is_outgoing & (col("status") == "DECLINED")),
    }
    login_aggs = {
        "logins": count("*"),
        "failed_logins": count_if(normalize_code("result").isin(*FAILED_RESULTS)),
        "devices": count_distinct("device_id"),
    }
    account_stats = (
        transactions.select(
            "*",
            posexplode(array("src_account_id", "dst_account_id")).alias(
                "side", "account_id"
            ),
        )
        .groupBy("account_id")
        .agg(*[expr.alias(name) for name, expr in txn_aggs.items()])
    )
    customer_stats = (
        accounts.join(account_stats, "account_id", "left")
        .groupBy("customer_id")
        .agg(*[F.sum(name).alias(name) for name in (*txn_aggs, "balance")])
    )
    login_stats = logins.groupBy("customer_id").agg(
        *[expr.alias(name) for name, expr in login_aggs.items()]
    )
    sanction_counts = materialize(
        sanctions.groupBy(col("entity_name").alias("name")).agg(
            count("*").alias("listings")
        )
    )
    return (
        customers.join(sanction_counts, "name", "left")
        .join(customer_stats, "customer_id", "left")
        .join(login_stats, "customer_id", "left")
        .select(
            "customer_id",
            "kyc_status",
            *[
                log_scale(name).alias(name)
                for name in ("listings", "balance", *txn_aggs, *login_aggs)
            ],
        )
    )


def score_alert_risk(
    features: DataFrame, alerted_customers: DataFrame, model_path: str
) -> DataFrame:
    """Return out-of-fold alert risk scores, and save a model trained on all customers for later use."""
    feature_cols = features.drop("customer_id").columns
    labelled = features.join(
        alerted_customers.withColumn("alerted", lit(True)), "customer_id", "left"
    )
    labelled = materialize(labelled.fillna(False, "alerted"))
    model = fit_risk_model(labelled, feature_cols, "alerted")
    if model:
        model.save(model_path)

    def fit_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        return with_risk_score(
            test_df, fit_risk_model(train_df, feature_cols, "alerted")
        )

    return cross_val_predict(labelled, "customer_id", fit_predict).select(
        "customer_id", "alerted", "score"
    )


def build_transaction_features(
    transactions: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return each transaction's ``txn_id``, ``ts`` and ``status``, followed by features that do not leak the status."""
    account_status = normalize_code("status").alias("standing")
    payers = accounts.select(
        col("account_id").alias("src_account_id"), "type", account_status
    )
    amount_bucket = floor(log_scale("amount")).cast("string")
    return (
        transactions.join(payers, "src_account_id", "left")
        .join(merchants.select("merchant_id", "category"), "merchant_id", "left")
        .select(
            "txn_id",
            "ts",
            "status",
            "type",
            "standing",
            "category",
            channel_code().alias("channel"),
            log_scale("amount").alias("size"),
            concat_ws("/", channel_code(), amount_bucket).alias("size_in_channel"),
            floor(hour("ts") / 3).cast("string").alias("time_of_day"),
        )
    )


def score_decline_risk(features: DataFrame, cutoff: str, model_path: str) -> DataFrame:
    """Train on posted and declined transactions before ``cutoff``, save the model, and score those at or after it."""
    feature_cols = features.drop("txn_id", "ts", "status").columns
    labelled = filter_known_timestamps(features).filter(
        col("status").isin("POSTED", "DECLINED")
    )
    labelled = materialize(labelled.withColumn("declined", col("status") == "DECLINED"))
    is_before_cutoff = col("ts") < time_literal(cutoff)
    model = fit_risk_model(labelled.filter(is_before_cutoff), feature_cols, "declined")
    if model:
        model.save(model_path)
    return with_risk_score(labelled.filter(~is_before_cutoff), model).select(
        "txn_id", "declined", "score"
    )
