"""Data quality checks on the raw tables: rule violations, duplicates and unparseable values.

Each function checks one entity's raw table; ``queries`` unions the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lag,
    length,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
)

from bankloom.entities import ENTITIES, LINEAGE_COLUMNS, LOAD_COLUMNS, Entity
from bankloom.functions.text import code_or_none, normalize_code, null_if_empty, trimmed
from bankloom.functions.times import is_ambiguous_date, parse_time
from bankloom.operators.columns import compute_once, literal_values
from bankloom.operators.rules import MISSING, check_primary_key
from bankloom.plans.cleaning.rows import (
    Cleaning,
    has_violation,
    clean_values,
    filter_invalid_rows,
    collect_violations,
)
from bankloom.sources.folders import materialize


def rule_violations(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return every value that is missing, too long or an invalid number, validating each row independently."""
    return filter_invalid_rows(Cleaning(raw, entity).rows, entity.fields).select(
        *LINEAGE_COLUMNS, inline(collect_violations(entity.fields))
    )


def check_not_null(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return violations for missing required values and keys."""
    return rule_violations(raw, entity).filter(col("rule") == MISSING)


def check_bounds(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return violations for strings that are too long and numbers that overflow or fail to parse."""
    return rule_violations(raw, entity).filter(col("rule") != MISSING)


def find_orphan_accounts(
    raw_accounts: DataFrame, raw_customers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return raw account rows with no typed customer, noting whether the customer was rejected or never ingested."""
    raw_customer_ids = raw_customers.select(
        normalize_code("customer_id").alias("customer_id"), lit(False).alias("is_typed")
    )
    known_customers = raw_customer_ids.unionByName(
        customers.select("customer_id", lit(True).alias("is_typed"))
    )
    known_customers = materialize(
        known_customers.groupBy("customer_id").agg(
            bool_or("is_typed").alias("is_typed")
        )
    )
    accounts = raw_accounts.select(
        *LINEAGE_COLUMNS,
        normalize_code("account_id").alias("account_id"),
        code_or_none(null_if_empty("customer_id")).alias("customer_id"),
    ).dropna(subset="customer_id")
    reason = when(col("is_typed").isNull(), "customer_unknown").when(
        ~col("is_typed"), "customer_rejected"
    )
    with_reason = accounts.join(known_customers, "customer_id", "left").select(
        *accounts.columns, reason.alias("reason")
    )
    return with_reason.dropna(subset="reason")


def validate_loads(
    raw: DataFrame, entity: Entity, parents: DataFrame | None = None
) -> DataFrame:
    """Count the rows in each load that would fail in strict mode, and report the first failing row number."""
    rows = clean_values(raw, entity)
    is_invalid = has_violation(entity.fields)
    if entity.keeps_first:
        is_invalid &= col(entity.key).isNotNull()
    if entity.parent:
        foreign_key = ENTITIES[entity.parent].key
        rows = rows.join(
            parents.select(foreign_key, lit(True).alias("has_parent")),
            foreign_key,
            "left",
        )
        is_invalid |= col("has_parent").isNull()
    flagged = compute_once(rows, bad_rownum=when(is_invalid, col("rownum_in_file")))
    loads = flagged.groupBy(*LOAD_COLUMNS).agg(
        count("*").alias("row_count"),
        count("bad_rownum").alias("bad_rows"),
        F.min("bad_rownum").alias("first_bad_rownum"),
    )
    return loads.withColumn("accepted", col("bad_rows") == 0)


def repeated_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate business keys with the number of distinct versions and loads for each."""
    version = array(
        *[null_if_empty(name) for name in entity.columns if name != entity.key]
    )
    rows = raw.select(
        normalize_code(entity.key).alias("business_key"),
        version.alias("version"),
        *LOAD_COLUMNS,
    )
    # Most keys are unique, so find duplicates by key first and compute the distinct counts only for those.
    duplicate_keys = materialize(check_primary_key(rows, ["business_key"]))
    return (
        rows.join(duplicate_keys, "business_key")
        .groupBy("business_key", "row_count")
        .agg(
            count_distinct("version").alias("variants"),
            count_distinct(*LOAD_COLUMNS).alias("loads"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
    )


def copied_loads(raw: DataFrame, entity: Entity) -> DataFrame:
    """Find loads that are row-for-row duplicates of an earlier load, regardless of file path.

    Loads are compared by a 128-bit fingerprint computed with partial aggregation, so raw rows are not shuffled.
    """
    hash_columns = [
        "rownum_in_file",
        *[coalesce(name, lit("")) for name in entity.columns],
    ]
    fingerprint = struct(
        *[
            bit_xor(xxhash64(lit(salt), *hash_columns)).alias(salt)
            for salt in ("high", "low")
        ]
    )
    loads = materialize(
        raw.groupBy(*LOAD_COLUMNS).agg(
            count("*").alias("row_count"), fingerprint.alias("fingerprint")
        )
    )
    originals = loads.groupBy("row_count", "fingerprint").agg(
        F.min(struct(*LOAD_COLUMNS)).alias("original")
    )
    duplicates = loads.join(originals, ["row_count", "fingerprint"]).filter(
        struct(*LOAD_COLUMNS) != col("original")
    )
    return duplicates.select(
        *LOAD_COLUMNS,
        "row_count",
        *[col(f"original.{name}").alias(f"original_{name}") for name in LOAD_COLUMNS],
    )


def detect_load_anomalies(
    raw: DataFrame, history_days: int = 8, factor: int = 2
) -> DataFrame:
    """Compare each ingest date's row count and gap since the last load with the rolling medians of earlier dates.

    ``verdict`` is ``late``, ``low`` or ``high`` if the gap or row count deviates by a factor of ``factor`` or more.
    """
    daily_counts = raw.groupBy(col("ingest_ts").cast("date").alias("ingest_date")).agg(
        count("*").alias("row_count")
    )
    # An unpartitioned window is safe here: there is at most one row per calendar day.
    date_window = Window.orderBy("ingest_date")
    trailing_window = date_window.rowsBetween(-history_days, -1)
    row_count = col("row_count")
    gap_days = col("pause_days")
    status = (
        when(gap_days >= factor * col("usual_pause_days"), "late")
        .when(row_count * factor <= col("usual_rows"), "low")
        .when(row_count >= factor * col("usual_rows"), "high")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn(
            "pause_days", datediff("ingest_date", lag("ingest_date").over(date_window))
        )
        .withColumn("usual_rows", percentile(row_count, 0.5).over(trailing_window))
        .withColumn("usual_pause_days", percentile(gap_days, 0.5).over(trailing_window))
        .withColumn("verdict", status)
    )


def profile_columns(raw: DataFrame, entity: Entity) -> DataFrame:
    """Compute null, blank and padded counts, exact distinct counts (raw and normalized) and max length per column."""
    unpivoted = raw.unpivot([], entity.columns, "column_name", "value")
    value_counts = unpivoted.groupBy(
        "column_name", null_if_empty("value").alias("value")
    ).count()
    value = col("value")
    normalized = col("folded")
    row_count = col("count")
    metrics = {
        "row_count": F.sum(row_count),
        "null_count": F.sum(when(value.isNull(), row_count)),
        "blank_count": F.sum(when(value.isNotNull() & normalized.isNull(), row_count)),
        "padded_count": F.sum(
            when(normalized.isNotNull() & (trimmed(value) != value), row_count)
        ),
        "distinct_count": count(value),
    }
    profiles = (
        value_counts.withColumn("folded", normalize_code(value))
        .groupBy("column_name", "folded")
        .agg(
            *[metric.alias(name) for name, metric in metrics.items()],
            F.max(length(value)).alias("length"),
        )
        .groupBy("column_name")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            count(normalized).alias("folded_count"),
            F.max("length").alias("max_length"),
        )
    )
    all_columns = literal_values(raw.sparkSession, "column_name", entity.columns)
    return all_columns.join(profiles, "column_name", "left").fillna(0)


def time_fallbacks(raw: DataFrame, column: str) -> DataFrame:
    """Count missing, unparseable and day/month-ambiguous timestamps in ``column`` per ingest date."""
    parsed = compute_once(
        raw,
        is_missing=coalesce(trimmed(column) == "", lit(True)),
        time=parse_time(column),
        is_ambiguous=col(column).rlike(r"\A\D*\d\d?[/-]") & is_ambiguous_date(column),
    )
    return parsed.groupBy(col("ingest_ts").cast("date").alias("ingest_date")).agg(
        count_if("is_missing").alias("missing"),
        count_if(col("time").isNull() & ~col("is_missing")).alias("unreadable"),
        count("time").alias("readable"),
        count_if("is_ambiguous").alias("ambiguous"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )
