"""Aggregations by customer, account, merchant category and branch. Large tables are pre-aggregated before joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    inline,
    last_day,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from bankloom.functions.numbers import as_money_total, total
from bankloom.functions.times import epoch, month_label, month_start
from bankloom.operators.columns import union_all
from bankloom.plans.bank import is_known_code, payments, filter_posted
from bankloom.sources.folders import materialize

ALL_LABEL = "(all)"
UNKNOWN_LABEL = "(unknown)"


def summarize_customers(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    logins: DataFrame,
) -> DataFrame:
    """Aggregate accounts, payments and logins to one row per customer. Missing counts and totals default to 0."""
    payment_totals = (
        payments(transactions)
        .groupBy(col("src_account_id").alias("account_id"))
        .agg(count("*").alias("payments"), F.sum("amount").alias("paid"))
    )
    account_totals = (
        accounts.join(payment_totals, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            *[F.sum(c).alias(c) for c in ("balance", "payments", "paid")],
        )
    )
    login_stats = logins.groupBy("customer_id").agg(
        count("*").alias("login_count"),
        count_distinct(when(is_known_code("device_id"), col("device_id"))).alias(
            "device_count"
        ),
        F.max(nullif("ts", epoch())).alias("last_login_ts"),
    )
    overview = customers.join(account_totals, "customer_id", "left").join(
        login_stats, "customer_id", "left"
    )
    return overview.fillna(
        0, ["account_count", "payments", "login_count", "device_count"]
    ).select(
        "customer_id",
        "kyc_status",
        "account_count",
        as_money_total("balance").alias("total_balance"),
        col("payments").alias("payment_count"),
        as_money_total("paid").alias("paid_amount"),
        "login_count",
        "device_count",
        "last_login_ts",
    )


def compute_daily_flows(transactions: DataFrame) -> DataFrame:
    """Compute daily outflows, inflows and the running net total per account. Refunds keep their sign."""
    account_by_side = create_map(
        lit("out"), "src_account_id", lit("in"), "dst_account_id"
    )
    entries = (
        filter_posted(transactions)
        .dropna(subset="amount")
        .select(
            explode(account_by_side).alias("side", "account_id"),
            col("ts").cast("date").alias("flow_date"),
            "amount",
        )
    )
    agg_exprs = []
    for side in ("out", "in"):
        amount = when(col("side") == side, col("amount"))
        agg_exprs += [
            count(amount).alias(f"{side}_count"),
            total(amount).alias(f"{side}_amount"),
        ]
    daily_totals = (
        entries.filter(is_known_code("account_id"))
        .groupBy("account_id", "flow_date")
        .agg(*agg_exprs)
    )
    # Skew is not a concern for this window: after aggregation, each account has at most one row per day.
    running_net = F.sum(col("in_amount") - col("out_amount")).over(
        Window.partitionBy("account_id").orderBy("flow_date")
    )
    return daily_totals.withColumn("running_net", as_money_total(running_net))


def summarize_spend_by_category(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Roll up spend by month and merchant category, by month, and overall, with the top merchant in each group."""
    spend = (
        filter_posted(transactions)
        .filter(col("amount").isNotNull() & is_known_code("merchant_id"))
        .groupBy(
            "merchant_id", "src_account_id", month_label("ts").alias("spend_month")
        )
        .agg(count("*").alias("txn_count"), F.sum("amount").alias("amount"))
        .join(merchants.select("merchant_id", "category"), "merchant_id", "left")
    )
    group_cols = ["spend_month", "category"]

    def rollup_key(month: Column, category: Column) -> Column:
        return struct(month.alias("spend_month"), category.alias("category"))

    month = col("spend_month")
    category = coalesce("category", lit(UNKNOWN_LABEL))
    grouping_sets = array(
        rollup_key(month, category),
        rollup_key(month, lit(ALL_LABEL)),
        rollup_key(lit(ALL_LABEL), lit(ALL_LABEL)),
    )
    spend = materialize(spend).select(
        "merchant_id", "src_account_id", "txn_count", "amount", inline(grouping_sets)
    )
    payer_counts = spend.groupBy(*group_cols).agg(
        count_distinct(
            when(is_known_code("src_account_id"), col("src_account_id"))
        ).alias("account_count")
    )
    totals = (
        spend.groupBy("merchant_id", *group_cols)
        .agg(F.sum("txn_count").alias("txn_count"), F.sum("amount").alias("amount"))
        .groupBy(*group_cols)
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total("amount").alias("total_amount"),
            min_by("merchant_id", struct(-col("amount"), "merchant_id")).alias(
                "top_merchant_id"
            ),
        )
    )
    return totals.join(payer_counts, group_cols).select(
        *group_cols, "txn_count", "total_amount", "account_count", "top_merchant_id"
    )


def summarize_deposits_by_branch(
    branches: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate total and non-KYC-verified deposits per branch, grouping unmatched branches into one row."""
    branch_names = branches.selectExpr("branch_id", "name AS branch_name")
    account_totals = (
        accounts.groupBy("customer_id", "branch_id")
        .agg(count("*").alias("accounts"), F.sum("balance").alias("balance"))
        .join(customers.select("customer_id", "kyc_status"), "customer_id", "left")
        .join(branch_names, "branch_id", "left")
        .withColumn(
            "branch_id",
            when(col("branch_name").isNull(), UNKNOWN_LABEL).otherwise(
                col("branch_id")
            ),
        )
    )
    is_unverified = ~col("kyc_status").eqNullSafe("VERIFIED")
    return (
        account_totals.unionByName(branch_names, allowMissingColumns=True)
        .groupBy("branch_id", "branch_name")
        .agg(
            coalesce(F.sum("accounts"), lit(0)).alias("account_count"),
            count_distinct("customer_id").alias("customer_count"),
            total("balance").alias("total_balance"),
            count_distinct(when(is_unverified, col("customer_id"))).alias(
                "unverified_customers"
            ),
            total(when(is_unverified, col("balance"))).alias("unverified_balance"),
        )
    )


def compute_month_end_deposits(history: DataFrame) -> DataFrame:
    """Compute month-end account counts and balances per branch, from its first account to the latest change overall.

    Each account version contributes a positive delta at ``valid_from`` and a negative delta at ``valid_to``.
    A cumulative sum of the deltas avoids exploding each version into one row per month.
    """
    timestamp_by_sign = create_map(lit(1), "valid_from", lit(-1), "valid_to")
    deltas = materialize(
        history.select(
            "branch_id", "balance", explode(timestamp_by_sign).alias("sign", "time")
        )
        .dropna(subset="time")
        .groupBy("branch_id", month_start("time").alias("month"))
        .agg(
            F.sum("sign").alias("accounts"),
            total(col("sign") * col("balance")).alias("balance_change"),
        )
    )
    last_month = deltas.agg(F.max("month")).scalar()
    month_spine = (
        deltas.groupBy("branch_id")
        .agg(F.min("month").alias("first"))
        .withColumn("last", last_month)
    )
    month_spine = month_spine.selectExpr(
        "branch_id", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month"
    )
    monthly_deltas = (
        union_all([deltas, month_spine])
        .groupBy("branch_id", last_day("month").alias("month_end"))
        .agg(
            F.sum("accounts").alias("accounts"),
            total("balance_change").alias("balance_change"),
        )
    )
    cumulative_window = Window.partitionBy("branch_id").orderBy("month_end")
    return monthly_deltas.select(
        "branch_id",
        "month_end",
        F.sum("accounts").over(cumulative_window).alias("account_count"),
        as_money_total(F.sum("balance_change").over(cumulative_window)).alias(
            "total_balance"
        ),
        "balance_change",
    )
