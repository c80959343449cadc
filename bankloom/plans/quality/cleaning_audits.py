"""Audits of the cleaning step for owners of the typed tables: changed values, dropped data and dangling foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    size,
    split,
    struct,
    when,
)

from bankloom.entities import CUSTOMERS, LINEAGE_COLUMNS, LOAD_COLUMNS, TRANSACTIONS
from bankloom.functions.numbers import coerce_numeric, total
from bankloom.functions.text import NONE, normalize_code
from bankloom.operators.columns import compute_once, drop_null_keys, union_all
from bankloom.operators.dedupe import distinct_rows, first_filled, last_row_by_key
from bankloom.plans.bank import is_known_code, filter_known_timestamps
from bankloom.plans.cleaning.rows import Cleaning, has_violation, clean_values

# Customer columns that a later row may correct, mapped to the placeholder that replaces nulls, if any.
CORRECTABLE_COLUMN_DEFAULTS = {
    "name": None,
    "kyc_status": NONE,
    "email": NONE.lower(),
    "phone": None,
    "address": None,
}

# Foreign keys that no constraint enforces, as {child entity: {column: parent entity}}.
UNENFORCED_FOREIGN_KEYS = {
    "accounts": {"branch_id": "branches"},
    "transactions": {
        "src_account_id": "accounts",
        "dst_account_id": "accounts",
        "merchant_id": "merchants",
    },
    "logins": {"customer_id": "customers", "device_id": "devices", "geo_id": "geos"},
}


def find_changed_customer_values(raw: DataFrame) -> DataFrame:
    """Return every raw customer value that differs from its cleaned value as a string, with lineage columns."""
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"raw.{name}").alias("raw_value"),
            col(name).cast("string").alias("clean_value"),
        )
        for name in CUSTOMERS.columns
    ]
    compared = clean_values(raw, CUSTOMERS).select(
        *LINEAGE_COLUMNS, inline(array(*comparisons))
    )
    return compared.filter(~col("raw_value").eqNullSafe(col("clean_value")))


def find_ignored_corrections(versions: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customer fields whose latest populated value differs from the first one, which the typed table keeps."""
    latest_aggs, comparisons = [], []
    for name, placeholder in CORRECTABLE_COLUMN_DEFAULTS.items():
        is_populated = col(name).isNotNull() & ~col(name).eqNullSafe(placeholder)
        latest_aggs.append(
            F.max(when(is_populated, struct(*LINEAGE_COLUMNS, name))).alias(
                f"latest_{name}"
            )
        )
        comparisons.append(
            struct(
                lit(name).alias("column_name"),
                col(name).alias("kept_value"),
                col(f"latest_{name}.{name}").alias("latest_value"),
                col(f"latest_{name}.ingest_ts").alias("latest_ingest_ts"),
            )
        )
    joined = customers.join(
        versions.groupBy("customer_id").agg(*latest_aggs), "customer_id"
    )
    compared = joined.select("customer_id", inline(array(*comparisons)))
    return compared.filter(col("kept_value") != col("latest_value"))


def compare_balances_by_dedup_policy(raw_accounts: DataFrame) -> DataFrame:
    """Return accounts whose balance differs across the four deduplication policies, with each policy's result."""
    rows = raw_accounts.withColumns(
        {
            "account_id": normalize_code("account_id"),
            "balance": coerce_numeric("balance"),
        }
    )
    ingest_order = struct(*LINEAGE_COLUMNS)
    balance_by_policy = {
        "first_filled": first_filled(col("balance"), ["first_seen"]),
        "first_row": min_by("balance", "first_seen"),
        "last_row": max_by("balance", "last_seen"),
        "last_distinct": max_by("balance", "first_seen"),
    }
    accounts = (
        drop_null_keys(rows, "account_id")
        .groupBy("account_id", "balance")
        .agg(
            count("*").alias("rows"),
            F.min(ingest_order).alias("first_seen"),
            F.max(ingest_order).alias("last_seen"),
        )
        .groupBy("account_id")
        .agg(
            F.sum("rows").alias("row_count"),
            *[balance.alias(policy) for policy, balance in balance_by_policy.items()],
        )
    )
    return accounts.filter(size(array_distinct(array(*balance_by_policy))) > 1)


def count_transaction_outcomes(raw: DataFrame) -> DataFrame:
    """Count the rejected, duplicate, superseded and kept rows in each load, and sum the kept amount.

    Outcomes are derived from the differences between per-load row counts at each stage, which avoids
    joining a per-row status back to the raw rows.
    """
    cleaning = Cleaning(raw, TRANSACTIONS)
    flagged = compute_once(cleaning.rows, is_bad=has_violation(TRANSACTIONS.fields))
    distinct_versions = distinct_rows(cleaning.versions.drop("raw"), LINEAGE_COLUMNS)
    latest_versions = last_row_by_key(
        distinct_versions.select("txn_id", *LINEAGE_COLUMNS, "amount"),
        ["txn_id"],
        LINEAGE_COLUMNS,
    )
    stages = union_all(
        [
            flagged.select(*LOAD_COLUMNS, "is_bad"),
            distinct_versions.select(*LOAD_COLUMNS, lit(True).alias("is_new")),
            latest_versions.select(*LOAD_COLUMNS, lit(True).alias("is_kept"), "amount"),
        ]
    )
    raw_count = count("is_bad")
    rejected_count = count_if("is_bad")
    distinct_count = count("is_new")
    kept_count = count("is_kept")
    return stages.groupBy(*LOAD_COLUMNS).agg(
        raw_count.alias("raw_rows"),
        rejected_count.alias("rejected_rows"),
        (raw_count - rejected_count - distinct_count).alias("repeated_rows"),
        (distinct_count - kept_count).alias("superseded_rows"),
        kept_count.alias("kept_rows"),
        total("amount").alias("kept_amount"),
    )


def summarize_rejections(cleaning: Cleaning) -> DataFrame:
    """Count rejected rows, affected keys and keys missing from the typed table, per column and rule."""
    key = cleaning.entity.key
    reasons = cleaning.rejected.select(
        normalize_code(key).alias(key), explode("reasons").alias("reason")
    )
    # Without record-level checks, any key with a valid row reaches the typed table, so deduplication can be skipped.
    retained_keys = (
        (cleaning.typed if cleaning.record_checks else cleaning.versions)
        .select(key)
        .distinct()
    )
    return (
        reasons.groupBy(key, "reason")
        .count()
        .join(retained_keys.withColumn("is_typed", lit(True)), key, "left")
        .groupBy(
            split("reason", ":")[0].alias("column_name"),
            split("reason", ":")[1].alias("rule"),
        )
        .agg(
            F.sum("count").alias("rejected_rows"),
            count(key).alias("affected_keys"),
            (count(key) - count("is_typed")).alias("lost_keys"),
        )
    )


def compute_arrival_delays(transactions: DataFrame, raw: DataFrame) -> DataFrame:
    """Count transactions by business date and days until first ingestion, with each date's cumulative share."""
    first_arrivals = raw.groupBy(normalize_code("txn_id").alias("txn_id")).agg(
        F.min("ingest_ts").alias("arrived_at")
    )
    txn_date = col("ts").cast("date")
    delay_days = datediff(col("arrived_at").cast("date"), txn_date)
    counts = (
        filter_known_timestamps(transactions)
        .join(first_arrivals, "txn_id")
        .groupBy(txn_date.alias("txn_date"), delay_days.alias("delay_days"))
        .agg(count("*").alias("txn_count"))
    )
    # Window partitions stay small: each business date has at most one row per ingest date.
    date_window = Window.partitionBy("txn_date")
    cumulative_share = F.sum("txn_count").over(
        date_window.orderBy("delay_days")
    ) / F.sum("txn_count").over(date_window)
    return counts.withColumn("arrived_share", cumulative_share)


def find_dangling_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find IDs in ``UNENFORCED_FOREIGN_KEYS`` columns with no parent row. ``tables`` maps entity names to typed tables."""
    references, parent_keys = [], {}
    for child, foreign_keys in UNENFORCED_FOREIGN_KEYS.items():
        fk_structs = [
            struct(
                lit(f"{child}.{name}").alias("link"),
                lit(parent).alias("parent"),
                col(name).alias("id"),
            )
            for name, parent in foreign_keys.items()
        ]
        references.append(
            tables[child].select(
                tables[child][0].alias("child_id"), inline(array(*fk_structs))
            )
        )
        for parent in foreign_keys.values():
            parent_keys[parent] = tables[parent].select(
                lit(parent).alias("parent"), tables[parent][0].alias("id")
            )
    return (
        union_all(references)
        .filter(is_known_code("id"))
        .groupBy("id", "parent", "link")
        .agg(count("*").alias("child_rows"), F.min("child_id").alias("first_child_id"))
        .join(union_all(parent_keys.values()), ["id", "parent"], "left_anti")
        .select("link", col("id").alias("missing_id"), "child_rows", "first_child_id")
    )
