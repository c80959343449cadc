"""Tests that building typed tables and capturing their changes avoid redundant scans."""

from __future__ import annotations

import json

import pytest

from bankloom.entities import BRANCHES, DEVICES
from bankloom.plans.cleaning.rows import Cleaning, typed_rows
from bankloom.sources import feed
from bankloom.sources.folders import materialize
from bankloom.sources.tables import TOMBSTONE_COLUMN
from bankloom.streaming.capture import ChangeCapturePublisher
from tests.comparison import assert_same_rows
from tests.stages import count_scanned_rows

ROW_COUNT = 6000


def raw_devices(spark, key_expr, row_count=ROW_COUNT):
    lineage = [
        "TIMESTAMP_NTZ '2024-01-01' AS ingest_ts",
        "'in.csv' AS source_file",
        "id AS rownum_in_file",
    ]
    values = [
        f"string({key_expr}) AS device_id",
        "'f' AS fingerprint",
        "string(id % 2) AS os",
        "'m' AS model",
    ]
    return materialize(
        spark.range(row_count, numPartitions=2).selectExpr(*lineage, *values)
    )


@pytest.mark.parametrize("rows", [ROW_COUNT, 0])
def test_counted_keys_are_not_rescanned_for_skew_detection(spark, rows):
    raw_df = raw_devices(spark, "CASE WHEN id < 3 THEN 0 WHEN id > 5 THEN id END", rows)
    actual = []
    assert (
        count_scanned_rows(
            spark, lambda: actual.extend(typed_rows(raw_df, DEVICES).collect())
        )
        <= 3.1 * rows
    )
    assert sorted(actual) == sorted(Cleaning(raw_df, DEVICES).typed.collect())


def test_skewed_key_is_pre_aggregated_before_shuffle(spark):
    typed_df = typed_rows(raw_devices(spark, "if(id % 3 = 0, 0, id)"), DEVICES)
    assert "REPARTITION" not in typed_df._jdf.queryExecution().executedPlan().toString()
    assert [row.os for row in typed_df.collect() if row.device_id == "0"] == ["1"]


def test_table_with_only_change_files_is_scanned_once(spark, warehouse):
    table = warehouse.keyed_output("t", ["id"])
    table.apply_changes(
        spark.sql(
            f"VALUES (1, NULL, false), (2, 'x', true) t(id, name, {TOMBSTONE_COLUMN})"
        )
    )
    assert (
        table.read()._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    assert_same_rows(table.read().collect(), [(1, None)])


def test_incremental_capture_scans_table_and_published_images_at_most_twice(
    spark, warehouse, tmp_path
):
    publisher = ChangeCapturePublisher(
        warehouse, f"{tmp_path}/feed", feed.FeedSettings(partitions=1)
    )
    rows = [{"branch_id": f"B-{n}", "name": "x"} for n in range(ROW_COUNT)]
    warehouse.typed(BRANCHES).replace(spark.createDataFrame(rows, BRANCHES.schema))
    publisher.publish()
    warehouse.typed(BRANCHES).replace(
        spark.createDataFrame([{"branch_id": "B-1"}, *rows[2:]], BRANCHES.schema)
    )
    for _ in range(2):
        assert 0 < count_scanned_rows(spark, publisher.publish) < 4.1 * ROW_COUNT
    changes = (
        feed.read_feed(spark, f"{tmp_path}/feed")
        .filter(f"offset_no >= {ROW_COUNT}")
        .orderBy("offset_no")
        .collect()
    )
    assert [(row.offset_no, json.loads(row.msg_value)["__op"]) for row in changes] == [
        (ROW_COUNT, "d"),
        (ROW_COUNT + 1, "u"),
    ]
