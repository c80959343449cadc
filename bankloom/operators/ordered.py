"""Skew-resistant window functions for data where one key holds a large share of the rows.

A plain window sends all rows of a key to one task. This module samples the input to detect skewed keys
and splits each into blocks of consecutive rows. The window runs per block, and any cross-block state
(a subtotal, a boundary row) comes from a summary table with one row per block. Sampling only affects
partitioning, never the result, and without a skewed key the plan is a single plain window.

The input is read more than once, so pass a stored table or the result of ``materialize``.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from bankloom.functions.text import as_column

MIN_BLOCK_ROWS_SETTING = "spark.bankloom.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 5_000
MAX_BLOCKS = 8192
BLOCKS_PER_PARTITION = 8
SAMPLES_PER_BLOCK = 20
KEY_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed so that it can be computed block by block.

    ``within`` computes the value inside a block, ``summary`` aggregates a block given each row's position,
    ``carry`` derives a block's carry-over value from the summaries of its key's blocks, and ``combine``
    merges the within-block value with the carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_carry(within: Column, carry: Column) -> Column:
    return coalesce(within, lit(0)) + coalesce(carry, lit(0))


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return BlockWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=_add_carry,
    )


def row_number() -> BlockWindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return running_sum(lit(1))


def key_total(value: Column | str) -> BlockWindowFunction:
    """Return the sum over all rows of the key, treating nulls as 0."""
    return BlockWindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: coalesce(F.sum(value), lit(0)),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - summary,
        combine=_add_carry,
    )


def last_non_null(value: Column | str) -> BlockWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return BlockWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda position: max_by(
            value, when(as_column(value).isNotNull(), position)
        ),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def _adjacent_value(
    value: Column | str,
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> BlockWindowFunction:
    # Wrap in a struct to distinguish an adjacent row with a null value from no adjacent row in this block.
    wrapped = struct(as_column(value).alias("value"))
    return BlockWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda position: boundary_agg(wrapped, position),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda within, carry: coalesce(within, carry)["value"],
    )


def lag_value(value: Column | str) -> BlockWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return _adjacent_value(value, lag, max_by)


def lead_value(value: Column | str) -> BlockWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return _adjacent_value(value, lead, min_by)


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_rows: int | None = None,
    **columns: BlockWindowFunction,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted ascending by ``order_by`` with nulls first.

    With no ``keys`` the window spans the whole table. ``order_by`` should be unique within a key, because
    tied rows stay in one block. Pass ``max_rows``, an upper bound on the size of ``df``, to skip a count.
    """
    order_by = [as_column(sort_col) for sort_col in order_by]
    key_hash = xxhash64(*keys) if keys else lit(0).cast("bigint")
    position = struct(
        key_hash.alias("key"),
        *[sort_col.alias(f"term{i}") for i, sort_col in enumerate(order_by)],
    )
    boundaries = _find_block_boundaries(
        df, position, df.count() if max_rows is None else max_rows
    )
    if not boundaries:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: func.combine(func.within(window), lit(None))
                for name, func in columns.items()
            }
        )

    is_skewed = key_hash.isin(sorted({int(boundary.key) for boundary in boundaries}))
    block_index = when(
        is_skewed, _find_block_index(df, position, boundaries)
    ).otherwise(0)
    blocked_df = df.withColumns(
        {"_key": struct(key_hash.alias("_hash"), *keys), "_block": block_index}
    )
    carry_window = Window.partitionBy("_key").orderBy("_block")
    carry_df = (
        blocked_df.filter(is_skewed)
        .groupBy("_key", "_block")
        .agg(*[func.summary(position).alias(name) for name, func in columns.items()])
        .select(
            "_key",
            "_block",
            *[
                func.carry(col(name), carry_window).alias(f"_{name}")
                for name, func in columns.items()
            ],
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    return (
        blocked_df.withColumns(
            {name: func.within(block_window) for name, func in columns.items()}
        )
        # Safe to broadcast: each boundary adds at most two rows, and there are fewer than MAX_BLOCKS boundaries.
        .join(broadcast(carry_df), ["_key", "_block"], "left")
        .withColumns(
            {
                name: func.combine(col(name), col(f"_{name}"))
                for name, func in columns.items()
            }
        )
        .drop("_key", "_block", *[f"_{name}" for name in columns])
    )


def weighted_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the row holding each key's exact median of ``value_col``, using ``weight_col`` as the frequency.

    If there are two middle values, the lower one is used. ``overall`` is the key's total weight.
    """
    cumulative_df = with_window_columns(
        counts_df,
        keys,
        [value_col],
        reached=running_sum(weight_col),
        overall=key_total(weight_col),
    )
    median_rank = ceil(col("overall") / 2)
    return cumulative_df.filter(
        median_rank.between(col("reached") - col(weight_col) + 1, col("reached"))
    ).drop("reached", weight_col)


def has_skewed_key(df: DataFrame, key: Column, max_key_rows: int | None = None) -> bool:
    """Estimate from a sample whether any key has too many rows for a single task.

    ``max_key_rows`` is an optional upper bound on rows per key. If it is small enough, the scan is skipped.
    """
    min_rows, max_blocks = _block_limits(df)
    if max_key_rows is not None and max_key_rows <= min_rows:
        return False
    key_counts_df = df.sample(KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    max_count, sample_size = key_counts_df.agg(
        F.max("count"), F.sum("count")
    ).collect()[0]
    return bool(sample_size) and max_count > max(
        min_rows * KEY_SAMPLE_FRACTION, sample_size / max_blocks
    )


def _block_limits(df: DataFrame) -> tuple[int, int]:
    """Return the minimum rows per block and the maximum number of blocks."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS)))
    return min_rows, min(
        BLOCKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")), MAX_BLOCKS
    )


def _find_block_boundaries(
    df: DataFrame, position: Column, row_count: int
) -> list[Row]:
    """Return the ascending positions, cast to strings, that split skewed keys into blocks of similar size."""
    min_rows, max_blocks = _block_limits(df)
    num_blocks = min(row_count // min_rows, max_blocks)
    if num_blocks < 2:
        return []
    sample_df = df.sample(
        min(1.0, num_blocks * SAMPLES_PER_BLOCK / row_count), seed=0
    ).select(position.alias("position"))
    positions_df = sample_df.select("position.*")
    # The sample is far smaller than this limit, which lets Spark sort it without a shuffle.
    sorted_df = positions_df.orderBy(*positions_df.columns).limit(
        4 * num_blocks * SAMPLES_PER_BLOCK
    )
    sample_rows = sorted_df.select(
        [col(name).cast("string") for name in positions_df.columns]
    ).collect()
    stride = len(sample_rows) // num_blocks + 1
    key_counts = Counter(row.key for row in sample_rows)
    return [row for row in sample_rows[stride::stride] if key_counts[row.key] > stride]


def _find_block_index(df: DataFrame, position: Column, boundaries: list[Row]) -> Column:
    """Return the number of boundaries at or before each row's position, using binary search."""
    position_type = df.select(position).schema[0].dataType.toNullable()
    json_schema = ArrayType(
        StructType([StructField(name, StringType()) for name in position_type.names])
    )
    # Send the boundaries (possibly thousands) to the JVM as one JSON string, which Catalyst folds into a constant array.
    boundary_array = from_json(
        lit(json.dumps([row.asDict() for row in boundaries])), json_schema
    ).cast(ArrayType(position_type))

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= position, index + step
        ).otherwise(index)

    return aggregate(
        lit([2**power for power in reversed(range(len(boundaries).bit_length()))]),
        lit(0),
        advance_index,
    )
