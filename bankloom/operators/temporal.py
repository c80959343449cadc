"""Temporal joins that avoid a per-key cross product.

Both operators union their two inputs and compute the result with a cumulative window per key, so the
cost is one sort regardless of how many rows a key or time range holds. The inputs are read more than
once, so pass stored tables or results of ``materialize``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from bankloom.operators.columns import union_all
from bankloom.operators.ordered import last_non_null, running_sum, with_window_columns


def _spread(df: DataFrame) -> Column:
    """Return a row hash as a tiebreaker, so that rows with the same key and time can be split across tasks."""
    return F.hash(*df.columns).alias("_spread")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    left_time_col: str,
    right_time_col: str,
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the struct ``output_col`` with the latest right row of the same key at or before each left row's time.

    The struct is null if there is no match. Among right rows with equal times, the greatest by ``ties`` is used.
    """
    tagged_right_df = right_df.dropna(subset=[join_key, right_time_col]).select(
        join_key,
        col(right_time_col).alias("_time"),
        lit(False).alias("_asks"),
        *[col(tie_col).alias(f"_tie_{tie_col}") for tie_col in ties],
        _spread(right_df),
        struct(*right_df.drop(join_key).columns).alias("_offer"),
    )
    tagged_left_df = left_df.select(
        join_key,
        col(left_time_col).alias("_time"),
        lit(True).alias("_asks"),
        _spread(left_df),
        struct("*").alias("_row"),
    )
    order_by = ["_time", "_asks", *[f"_tie_{tie_col}" for tie_col in ties], "_spread"]
    filled_df = with_window_columns(
        union_all([tagged_right_df, tagged_left_df]),
        [join_key],
        order_by,
        latest=last_non_null("_offer"),
    )
    return filled_df.filter("_asks").select("_row.*", col("latest").alias(output_col))


def sum_in_range(
    probe_df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    event_time_col: str,
    start: Column,
    end: Column,
    **sums: Column,
) -> DataFrame:
    """Add to each probe row the ``sums`` over its key's events from ``start`` (inclusive) to ``end`` (exclusive).

    ``start`` and ``end`` are evaluated on ``probe_df``, and ``sums`` on ``events_df``. Probe rows must be distinct.
    Each sum is the running total at the end of the range minus the running total at its start.
    """
    bounds = array(
        struct(start.alias("_time"), lit(-1).alias("_sign")),
        struct(end.alias("_time"), lit(1).alias("_sign")),
    )
    bounds_df = probe_df.select(
        join_key, _spread(probe_df), struct("*").alias("_row"), inline(bounds)
    )
    values_df = events_df.dropna(subset=[join_key, event_time_col]).select(
        join_key,
        col(event_time_col).alias("_time"),
        _spread(events_df),
        *[value.alias(name) for name, value in sums.items()],
    )
    is_event = col("_sign").isNull()
    totals_df = with_window_columns(
        union_all([bounds_df, values_df]),
        [join_key],
        ["_time", is_event, "_spread"],
        **{name: running_sum(name) for name in sums},
    )
    return (
        totals_df.filter(~is_event)
        .groupBy("_row")
        .agg(
            *[
                F.sum(when(col("_sign") > 0, col(name)).otherwise(-col(name))).alias(
                    name
                )
                for name in sums
            ]
        )
        .select("_row.*", *sums)
    )
