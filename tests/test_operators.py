"""Test deduplication policies, upserts, key constraints and column transformations."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, md5
from pyspark.sql.types import StructType

from bankloom.operators import columns
from bankloom.operators.dedupe import DedupePolicy, deduplicate_by_key
from bankloom.operators.merge import merge_upsert, merge_with_actions
from bankloom.operators.messages import sample_per_topic
from bankloom.operators.rules import check_foreign_key, check_primary_key
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (DedupePolicy.FIRST_FILLED, ("p", "x")),
        (DedupePolicy.FIRST_ROW, (None, "x")),
        (DedupePolicy.LAST_ROW, ("p", "y")),
        (DedupePolicy.LAST_DISTINCT, ("q", "z")),
    ],
)
def test_deduplicate_by_key_applies_policy(spark, policy, expected):
    rows = [
        ("k", 4, "p", "y"),
        ("k", 1, None, "x"),
        ("k", 3, "q", "z"),
        ("k", 2, "p", "y"),
    ]
    versions_df = spark.createDataFrame(
        rows, "key string, arrival int, a string, b string"
    )
    assert deduplicate_by_key(versions_df, ["key"], ["arrival"], policy).select(
        "a", "b"
    ).collect() == [expected]


def test_upsert_overwrites_with_nulls_and_deletes_nothing(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (4, None)], "id int, value string"
    )
    source_df = spark.createDataFrame(
        [(None, 2), ("c", 3), (None, 4)], "value string, id int"
    )
    expected = [
        (1, "a", "untouched"),
        (2, None, "updated"),
        (3, "c", "inserted"),
        (4, None, "unchanged"),
    ]
    merged_df = merge_upsert(target_df, source_df, ["id"])
    assert_same_rows(
        merge_with_actions(target_df, source_df, ["id"]).collect(), expected
    )
    assert_same_rows(merged_df.collect(), [row[:2] for row in expected])
    assert_same_rows(
        merge_upsert(merged_df, source_df, ["id"]).collect(), merged_df.collect()
    )


def test_primary_and_foreign_key_checks_report_violations(spark):
    child_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, None)], "id int, parent string"
    )
    assert check_primary_key(child_df, ["id"]).collect() == [(1, 2)]
    assert check_foreign_key(
        child_df, columns.literal_values(spark, "parent", ["a"]), "parent"
    ).collect() == [(1, "b")]


def test_column_transformations_handle_special_characters_in_names(spark):
    df = spark.createDataFrame(
        [("", float("nan"), "7"), ("x", 1.0, "x")], [" a.b ", "c`d\t", "n"]
    )
    normalized_df = columns.normalize_nulls(columns.trim_headers(df))
    assert normalized_df.columns == ["a.b", "c`d", "n"]
    assert normalized_df.collect() == [(None, None, "7"), ("x", 1.0, "x")]
    assert columns.conform_schema(
        normalized_df, StructType.fromDDL("n int, `a.b` string")
    ).collect() == [(7, None), (None, "x")]


def test_compute_once_prevents_expression_inlining_in_filter(spark):
    df = columns.compute_once(spark.range(9), digest=md5(col("id").cast("string")))
    plan = (
        df.filter("digest > '1' AND digest < 'e'")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("md5(") == 1


def test_sample_per_topic_returns_first_n_messages(spark):
    exprs = [
        "string(id % 2) topic",
        "0 partition_no",
        "id offset_no",
        "TIMESTAMP_NTZ '2024-01-01' sent_at",
    ]
    sample_df = sample_per_topic(spark.range(200).selectExpr(*exprs), n=2)
    assert sorted(row.offset_no for row in sample_df.collect()) == [0, 1, 2, 3]
