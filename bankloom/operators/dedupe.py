"""Four strategies for deduplicating to one row per key.

All use aggregations rather than window functions: each task partially aggregates its own rows, so a
skewed key reaches the final aggregation as one row per task. ``order`` lists the columns that sort a
key's rows from first to last; the result takes their values from the first or last row selected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when


class DedupePolicy(Enum):
    """Which version of a key to keep. For the values null, 5, 7, 5 the policies return 5, null, 5 and 7, in order."""

    FIRST_FILLED = "first_filled"
    FIRST_ROW = "first_row"
    LAST_ROW = "last_row"
    LAST_DISTINCT = "last_distinct"


def first_filled(value: Column, order: Sequence[str]) -> Column:
    """Aggregate function: return the first non-null value by ``order``."""
    return min_by(value, when(value.isNotNull(), struct(*order)))


def first_non_null_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per key with the first non-null value of each column. Values may come from different rows."""
    agg_exprs = [
        first_filled(col(name), order).alias(name)
        for name in df.columns
        if name not in (*key, *order)
    ]
    merged = df.groupBy(*key).agg(F.min(struct(*order)).alias("_order"), *agg_exprs)
    return merged.select("*", "_order.*").select(df.columns)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*key, *order)]
    selected = df.groupBy(*key).agg(
        agg_fn(struct(*order, *value_columns)).alias("_row")
    )
    return selected.select(*key, "_row.*").select(df.columns)


def first_row_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire first row for each key, including its nulls."""
    return _select_row_per_key(df, key, order, F.min)


def last_row_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the entire last row for each key, including its nulls."""
    return _select_row_per_key(df, key, order, F.max)


def distinct_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the first occurrence."""
    return first_row_by_key(
        df, [name for name in df.columns if name not in order], order
    )


def last_distinct_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's latest version by first occurrence, so replaying an old version has no effect."""
    return last_row_by_key(distinct_rows(df, order), key, order)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], policy: DedupePolicy
) -> DataFrame:
    """Deduplicate to one row per key according to ``policy``."""
    strategies = {
        DedupePolicy.FIRST_FILLED: first_non_null_by_key,
        DedupePolicy.FIRST_ROW: first_row_by_key,
        DedupePolicy.LAST_ROW: last_row_by_key,
        DedupePolicy.LAST_DISTINCT: last_distinct_by_key,
    }
    return strategies[policy](df, key, order)
