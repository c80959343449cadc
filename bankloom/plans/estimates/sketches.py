"""Approximate distinct counts, quantiles and heavy hitters. Only sketches are shuffled, never the raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    try_subtract,
)

from bankloom.functions.text import normalize_code
from bankloom.functions.times import epoch_millis, month_label, month_start
from bankloom.operators.messages import read_changes, select_expected_topics
from bankloom.plans.bank import channel_code, is_known_code, payments, filter_posted
from bankloom.sources.feed import EXPECTED_TOPICS

# 2**13 registers give a standard error of about 1.2%; small cardinalities are nearly exact.
HLL_REGISTER_BITS = 13
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


def _approx_quantile_aggs(column: str, **quantiles: float) -> list[Column]:
    """Return one aggregate expression per named quantile, all computed from a single sketch."""
    sketch = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_distinct_payers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct paying accounts per merchant and month, and overall by merging the monthly HLL sketches."""
    sales = filter_posted(transactions).filter(
        is_known_code("src_account_id") & is_known_code("merchant_id")
    )
    monthly_sketches = sales.groupBy(
        "merchant_id", month_label("ts").alias("month")
    ).agg(
        count("*").alias("txn_count"),
        hll_sketch_agg("src_account_id", HLL_REGISTER_BITS).alias("sketch"),
    )
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("payers"),
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 payment amounts per channel and month."""
    grouped = payments(transactions).groupBy(
        channel_code().alias("channel"), month_start("ts").alias("txn_month")
    )
    return grouped.agg(
        count("*").alias("txn_count"),
        *_approx_quantile_aggs("amount", p50=0.5, p95=0.95, p99=0.99),
    )


def find_heavy_hitters(
    raw_df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return each column's codes that occur in at least ``min_share`` of the rows, and none below half that share."""
    top_k = math.ceil(2 / min_share)
    sketches = {
        name: call_function(
            "approx_top_k", normalize_code(name), lit(top_k), lit(10 * top_k)
        )
        for name in columns
    }
    sketches_by_column = create_map(
        *[lit(part) for entry in sketches.items() for part in entry]
    )
    return (
        raw_df.agg(count("*").alias("rows"), sketches_by_column.alias("sketches"))
        .select("rows", explode("sketches").alias("column_name", "items"))
        .select(
            "rows", "column_name", inline("items").alias("key_value", "row_estimate")
        )
        .filter(
            col("key_value").isNotNull()
            & (col("row_estimate") >= col("rows") * min_share * 0.75)
        )
        .drop("rows")
    )


def estimate_publish_lag(messages: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50 and p99 lag from source change to message, per topic and day."""
    changes = read_changes(select_expected_topics(messages, EXPECTED_TOPICS)).dropna(
        subset="source_ts_ms"
    )
    return (
        changes.withColumn("lag", try_subtract(epoch_millis("sent_at"), "source_ts_ms"))
        .groupBy("topic", col("sent_at").cast("date").alias("sent_date"))
        .agg(
            count("*").alias("message_count"),
            F.max("lag").alias("max_lag_ms"),
            *_approx_quantile_aggs("lag", p50_lag_ms=0.5, p99_lag_ms=0.99),
        )
    )
