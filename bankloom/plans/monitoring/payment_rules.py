"""Rules that detect suspicious patterns in an account's payments.

Payments can be heavily skewed towards payroll or settlement accounts, so no rule processes all of an
account's rows in one task or self-joins them. Typed timestamps have whole-second precision.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lag, lit, sequence, struct

from bankloom.functions.numbers import MONEY, as_money_total, total
from bankloom.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    add_seconds,
    seconds_between,
)
from bankloom.operators.ordered import (
    lag_value,
    row_number,
    running_sum,
    with_window_columns,
    weighted_median,
)
from bankloom.operators.temporal import as_of_join, sum_in_range
from bankloom.plans.bank import (
    channel_code,
    is_known_code,
    is_large,
    payments,
    extract_transfers,
)
from bankloom.sources.folders import materialize

BLOCKED_STATUSES = ("FROZEN", "CLOSED")
CASH_REPORTING_LIMIT = 10_000

_PAYER_COLUMN = "src_account_id"


def _materialize_account_payments(
    transactions: DataFrame, *extra_cols: str
) -> DataFrame:
    account_payments = payments(transactions).filter(is_known_code(_PAYER_COLUMN))
    return materialize(
        account_payments.select("txn_id", _PAYER_COLUMN, "ts", "amount", *extra_cols)
    )


def find_double_charges(transactions: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find payments that follow one with the same account, merchant and amount by at most ``within_seconds``."""
    charge_key = [_PAYER_COLUMN, "merchant_id", "amount"]
    charges = _materialize_account_payments(
        transactions.filter(is_known_code("merchant_id")), "merchant_id"
    )
    with_previous = with_window_columns(
        charges, charge_key, ["ts", "txn_id"], before=lag_value(struct("txn_id", "ts"))
    )
    return with_previous.select(
        "txn_id",
        col("before.txn_id").alias("previous_txn_id"),
        *charge_key,
        seconds_between("before.ts", "ts").alias("gap_seconds"),
    ).filter(col("gap_seconds") <= within_seconds)


def find_dormant_reactivations(
    transactions: DataFrame, idle_days: int = 60
) -> DataFrame:
    """Find the first payment after each dormant period, with the account's total paid in the week starting then.

    A gap of ``idle_days`` cannot fit in one time bucket of that width, so only each bucket's first and last payments are compared.
    """
    account_payments = _materialize_account_payments(transactions)

    def time_bucket(ts: Column | str) -> Column:
        return floor(epoch_seconds(ts) / (idle_days * DAY))

    bucket_bounds = account_payments.groupBy(
        _PAYER_COLUMN, time_bucket("ts").alias("period")
    ).agg(F.min(struct("ts", "txn_id")).alias("first"), F.max("ts").alias("last_ts"))
    previous_ts = lag("last_ts").over(
        Window.partitionBy(_PAYER_COLUMN).orderBy("period")
    )
    reactivations = (
        bucket_bounds.select(
            "first.txn_id", _PAYER_COLUMN, "first.ts", previous_ts.alias("previous_ts")
        )
        .withColumn(
            "idle_days", floor(seconds_between("previous_ts", "ts") / DAY).cast("int")
        )
        .filter(col("idle_days") >= idle_days)
    )
    week_end = add_seconds("ts", 7 * DAY - 1)
    week_buckets = materialize(
        reactivations.withColumn(
            "period", explode(sequence(time_bucket("ts"), time_bucket(week_end)))
        )
    )
    return (
        account_payments.select(
            _PAYER_COLUMN,
            time_bucket("ts").alias("period"),
            col("ts").alias("paid_at"),
            "amount",
        )
        .join(week_buckets, [_PAYER_COLUMN, "period"])
        .filter(col("paid_at").between(col("ts"), week_end))
        .groupBy(reactivations.columns)
        .agg(total("amount").alias("week_amount"))
    )


def find_cash_structuring(
    transactions: DataFrame, window_hours: int = 72, min_payments: int = 3
) -> DataFrame:
    """Find cash payments under the reporting limit whose rolling total over ``window_hours`` exceeds it."""
    cash = _materialize_account_payments(
        transactions.filter(
            (channel_code() == "CASH") & (col("amount") < CASH_REPORTING_LIMIT)
        )
    )
    start = add_seconds("ts", -window_hours * HOUR)
    end = add_seconds("ts", 1)
    rolling_totals = sum_in_range(
        cash.drop("amount"),
        cash,
        _PAYER_COLUMN,
        "ts",
        start,
        end,
        window_count=lit(1),
        window_amount=col("amount"),
    )
    is_structuring = (col("window_count") >= min_payments) & (
        col("window_amount") > CASH_REPORTING_LIMIT
    )
    return rolling_totals.filter(is_structuring).withColumn(
        "window_amount", as_money_total("window_amount")
    )


def find_pass_through(
    transactions: DataFrame, window_hours: int = 24, min_ratio: Decimal = Decimal("0.9")
) -> DataFrame:
    """Find large transfers whose recipient sends out at least ``min_ratio`` of the amount within ``window_hours``."""
    transfers = materialize(extract_transfers(transactions))
    incoming = transfers.filter(is_large()).selectExpr(
        "txn_id", "dst AS account_id", "ts", "amount AS in_amount"
    )
    outgoing = transfers.withColumnRenamed("src", "account_id")
    start = add_seconds("ts", 1)
    end = add_seconds("ts", window_hours * HOUR + 1)
    with_outflows = sum_in_range(
        incoming,
        outgoing,
        "account_id",
        "ts",
        start,
        end,
        out_count=lit(1),
        out_amount=col("amount"),
    )
    with_outflows = with_outflows.withColumn("out_amount", as_money_total("out_amount"))
    return with_outflows.filter(col("out_amount") >= col("in_amount") * min_ratio)


def find_new_payee_transfers(
    transactions: DataFrame, min_prior_transfers: int = 3, factor: int = 5
) -> DataFrame:
    """Find large first-time transfers to a payee that exceed ``factor`` times the sender's prior average."""
    transfers = materialize(extract_transfers(transactions))
    first_transfers = transfers.groupBy("src", "dst").agg(
        F.min(struct("ts", "txn_id", "amount")).alias("first")
    )
    large_first_transfers = first_transfers.select("first.*").filter(is_large())
    running_totals = with_window_columns(
        transfers,
        ["src"],
        ["ts", "txn_id"],
        place=row_number(),
        sent=running_sum("amount"),
    )
    prior_count = col("place") - 1
    prior_amount = col("sent") - col("amount")
    return (
        running_totals.filter(
            (prior_count >= min_prior_transfers)
            & (col("amount") * prior_count > prior_amount * factor)
        )
        .join(large_first_transfers, "txn_id", "left_semi")
        .select(
            *transfers.columns,
            prior_count.alias("earlier_count"),
            as_money_total(prior_amount).alias("earlier_amount"),
        )
        .withColumnsRenamed({"src": _PAYER_COLUMN, "dst": "dst_account_id"})
    )


def find_unusual_amounts(
    transactions: DataFrame, min_payments: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Find payments more than ``mad_threshold`` median absolute deviations (MAD) above their account's median."""
    account_payments = _materialize_account_payments(transactions)
    amount_counts = materialize(
        account_payments.groupBy(_PAYER_COLUMN, "amount").count()
    )
    medians = weighted_median(amount_counts, [_PAYER_COLUMN], "amount", "count").filter(
        col("overall") >= min_payments
    )
    medians = materialize(
        medians.select(_PAYER_COLUMN, col("amount").alias("median_amount"))
    )
    deviation = F.abs(col("amount") - col("median_amount")).cast(MONEY)
    deviations = materialize(
        amount_counts.join(medians, _PAYER_COLUMN)
        .withColumn("spread", deviation)
        .drop("amount")
    )
    baselines = materialize(
        weighted_median(deviations, [_PAYER_COLUMN], "spread", "count")
    )
    outliers = account_payments.join(baselines, _PAYER_COLUMN).filter(
        col("amount") > col("median_amount") + mad_threshold * col("spread")
    )
    return outliers.select("txn_id", _PAYER_COLUMN, "amount", "median_amount", "spread")


def find_blocked_payments(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Find payments made while the account was frozen or closed, according to the materialized SCD2 ``history``."""
    versions = history.select(
        col("account_id").alias(_PAYER_COLUMN),
        "valid_from",
        col("status").alias("account_status"),
    )
    is_blocked = col("account_status").isin(*BLOCKED_STATUSES)
    ever_blocked = materialize(
        versions.filter(is_blocked).select(_PAYER_COLUMN).distinct()
    )
    candidates = (
        payments(transactions)
        .join(ever_blocked, _PAYER_COLUMN, "left_semi")
        .select("txn_id", _PAYER_COLUMN, "ts", "amount")
    )
    # An account's validity intervals are contiguous, so an as-of join on valid_from finds the version in effect.
    matched = as_of_join(
        materialize(candidates), versions, _PAYER_COLUMN, "ts", "valid_from", "version"
    )
    return matched.select(
        *candidates.columns, "version.account_status", "version.valid_from"
    ).filter(is_blocked)
