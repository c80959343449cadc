"""Merchant category prediction from names and merchant category codes (MCCs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    max_by,
    size,
    split,
    struct,
    when,
)

from bankloom.sources.folders import materialize

SMOOTHING = 0.3
# An MCC is more informative than a single name token, so it is weighted as this many tokens.
MCC_WEIGHT = 3


def _leave_one_out_count(count_column: str, held_out_count: Column | int) -> Column:
    return col(count_column) - when(
        col("choice") == col("category"), held_out_count
    ).otherwise(0)


def _leave_one_out_mode(category_totals: DataFrame) -> Column:
    """Return the most frequent category excluding the current merchant, which can only be one of the top two."""
    top_two = [
        (-row.merchants, row.choice)
        for row in category_totals.orderBy(desc("merchants"), "choice").take(2)
    ]
    (first_neg_count, first), (second_neg_count, second) = [
        *top_two,
        (0, None),
        (0, None),
    ][:2]
    remains_mode = first_neg_count < -1 and (
        second is None or (first_neg_count + 1, first) < (second_neg_count, second)
    )
    return (
        when(col("category") == first, first if remains_mode else second)
        .otherwise(first)
        .cast("string")
    )


def predict_categories(merchants: DataFrame) -> DataFrame:
    """Return each merchant's ``predicted_category`` from a leave-one-out naive Bayes model.

    The model is a table of counts by token and category, so it scales to any number of either, and a merchant is
    held out by subtracting its own counts. Candidates are the categories that share a token with the merchant; if
    there are none, the most frequent category is used. The prediction can impute a missing category, or flag a
    recorded one as suspect when the two differ.
    """
    mcc_tokens = array_repeat(
        concat(lit("mcc "), col("mcc").cast("string")), MCC_WEIGHT
    )
    tokens = array_compact(concat(coalesce(split("name", " "), array()), mcc_tokens))
    tokenized = materialize(
        merchants.select("merchant_id", "category", tokens.alias("tokens"))
    )
    term_freqs = tokenized.select(
        "*",
        explode(array_distinct("tokens")).alias("token"),
        size("tokens").alias("length"),
    )
    term_freqs = term_freqs.withColumn(
        "uses", col("length") - size(expr("array_remove(tokens, token)"))
    ).drop("tokens")

    candidate = col("category").alias("choice")
    token_counts = materialize(
        term_freqs.dropna(subset="category")
        .groupBy("token", candidate)
        .agg(F.sum("uses").alias("seen"))
    )
    category_totals = tokenized.dropna(subset="category").groupBy(candidate)
    category_totals = materialize(
        category_totals.agg(
            count("*").alias("merchants"), F.sum(size("tokens")).alias("all_seen")
        )
    )
    vocab_size = term_freqs.select("token").distinct().count()

    loo_token_count = _leave_one_out_count("seen", col("uses"))
    # Sum as decimals so that the result is independent of row order and ties are deterministic.
    token_score = F.sum(
        (col("uses") * log1p(loo_token_count / SMOOTHING)).cast("decimal(18,9)")
    )
    unseen_log_prob = log(
        SMOOTHING
        / (_leave_one_out_count("all_seen", col("length")) + SMOOTHING * vocab_size)
    )
    score = (
        log(_leave_one_out_count("merchants", 1))
        + col("length") * unseen_log_prob
        + col("support")
    )
    best_candidates = (
        term_freqs.join(token_counts, "token")
        .filter(loo_token_count > 0)
        .groupBy("merchant_id", "category", "length", "choice")
        .agg(token_score.alias("support"))
        .join(category_totals, "choice")
        .groupBy("merchant_id")
        .agg(max_by("choice", struct(score, "choice")).alias("best"))
    )
    predicted = coalesce("best", _leave_one_out_mode(category_totals)).alias(
        "predicted_category"
    )
    return tokenized.join(best_candidates, "merchant_id", "left").select(
        "merchant_id", "category", predicted
    )
