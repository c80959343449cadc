"""Test the skew-resistant window functions and temporal joins against native windows and brute force."""

from __future__ import annotations

import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, lit, row_number, when

from bankloom.operators import ordered
from bankloom.operators.temporal import as_of_join, sum_in_range
from bankloom.sources.folders import materialize
from tests.comparison import assert_same_rows

SCHEMA = "id int, key string, time int, value int"


def generate_random_rows(seed: int, count: int) -> list[tuple]:
    """Return skewed rows with many tied times and some nulls: about a third share a key, a quarter have a null key."""
    choice = Random(seed).choice
    keys = ["busy"] * 4 + [None] * 3 + list("abcde")
    return [
        (
            i,
            choice(keys),
            choice([None, *range(40)]),
            choice([None, None, *range(-3, 9)]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("count", [0, 30, 900])
def test_block_window_functions_match_native_window(spark, keys, count):
    df = materialize(spark.createDataFrame(generate_random_rows(1, count), SCHEMA))
    window = Window.partitionBy(*keys).orderBy("time", "id")
    function_pairs = {
        "place": (ordered.row_number(), row_number().over(window)),
        "so_far": (
            ordered.running_sum("value"),
            coalesce(F.sum("value").over(window), lit(0)),
        ),
        "overall": (
            ordered.key_total("value"),
            coalesce(F.sum("value").over(Window.partitionBy(*keys)), lit(0)),
        ),
        "filled": (
            ordered.last_non_null("value"),
            last("value", ignorenulls=True).over(window),
        ),
        "before": (ordered.lag_value("value"), lag("value").over(window)),
        "after": (ordered.lead_value("value"), lead("value").over(window)),
    }
    actual_df = ordered.with_window_columns(
        df,
        keys,
        ["time", "id"],
        **{name: pair[0] for name, pair in function_pairs.items()},
    )
    assert_same_rows(
        actual_df.collect(),
        df.withColumns(
            {name: pair[1] for name, pair in function_pairs.items()}
        ).collect(),
    )


def test_hot_key_is_split_into_small_blocks(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    row_number_in_block = ordered.BlockWindowFunction(
        within=lambda window: row_number().over(window),
        summary=lambda _: F.count("*"),
        carry=lambda summary, _: summary,
        combine=lambda within, _: within,
    )
    windowed_df = ordered.with_window_columns(
        df, ["key"], ["id"], size=row_number_in_block
    )
    assert windowed_df.agg(F.max("size")).first()[0] < 2_000
    assert (
        "from_json" not in windowed_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_row_number_is_correct_across_thousands_of_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    session.conf.set(ordered.MIN_BLOCK_ROWS_SETTING, "10")
    numbered_df = ordered.with_window_columns(
        session.range(100_000), [], [-col("id")], place=ordered.row_number()
    )
    assert numbered_df.filter(col("id") + col("place") == 100_000).count() == 100_000


def test_weighted_median_returns_lower_median(spark):
    rows = [row for row in generate_random_rows(2, 900) if row[2] is not None]
    counts_df = materialize(
        spark.createDataFrame(rows, SCHEMA).groupBy("key", "time").count()
    )
    expected = {
        key: statistics.median_low(row[2] for row in rows if row[1] == key)
        for _, key, _, _ in rows
    }
    medians_df = ordered.weighted_median(counts_df, ["key"], "time", "count")
    assert_same_rows(medians_df.select("key", "time").collect(), expected.items())


def test_as_of_join_matches_latest_row_and_breaks_ties(spark):
    left = generate_random_rows(3, 400)
    right = generate_random_rows(4, 200)

    def find_latest_id(key, time):
        candidates = [
            (t, i)
            for i, k, t, _ in right
            if None not in (k, t, time) and k == key and t <= time
        ]
        return max(candidates, default=(None, None))[1]

    dfs = [materialize(spark.createDataFrame(rows, SCHEMA)) for rows in (left, right)]
    joined_df = as_of_join(*dfs, "key", "time", "time", "match", ties=["id"])
    assert_same_rows(
        joined_df.select("id", "match.id").collect(),
        [(i, find_latest_id(key, time)) for i, key, time, _ in left],
    )


def test_sum_in_range_includes_start_and_excludes_end(spark):
    probes = generate_random_rows(5, 300)
    events = generate_random_rows(6, 600)

    def expected_sum(key, time):
        return sum(
            v or 0
            for _, k, t, v in events
            if None not in (k, t, time) and k == key and time - 5 <= t < time
        )

    dfs = [
        materialize(spark.createDataFrame(rows, SCHEMA)) for rows in (probes, events)
    ]
    sums_df = sum_in_range(
        *dfs, "key", "time", col("time") - 5, col("time"), total=col("value")
    )
    assert_same_rows(
        sums_df.collect(), [(*row, expected_sum(row[1], row[2])) for row in probes]
    )
