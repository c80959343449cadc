"""Test that tasks maintaining and reading streaming tables limit sort memory by sorting few, narrow rows."""

from __future__ import annotations

import pyarrow.parquet as pq

from bankloom.entities import DEVICES
from bankloom.sources import feed
from bankloom.sources.day_log import DayPartitionedLog
from bankloom.sources.tables import TOMBSTONE_COLUMN
from bankloom.streaming import loading
from bankloom.streaming.runner import StreamRunner
from tests.comparison import assert_same_rows
from tests.stages import collect_stage_metrics


def test_read_sorts_only_after_shuffle_and_keeps_latest_change(spark, warehouse):
    table = warehouse.keyed_output("t", ["id"])

    def apply_batch(values_sql, condition="true"):
        table.apply_changes(
            spark.sql(f"VALUES {values_sql} t(id, name, {TOMBSTONE_COLUMN})").filter(
                condition
            )
        )

    apply_batch("(1, 'z', false), (2, 'z', false), (3, 'z', false), (NULL, 'z', false)")
    apply_batch("(1, 'never', false)", "false")
    for _ in range(7):
        apply_batch("(1, 'y', false)")
    apply_batch(
        "(1, NULL, false), (2, NULL, true), (4, 'b', false), (4, 'a', false), (NULL, 'a', false)"
    )
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange")
    assert_same_rows(
        table.read().collect(), [(1, None), (3, "z"), (4, "b"), (None, "a")]
    )


def test_log_append_peak_memory_is_independent_of_label_length(spark, warehouse):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "date_from_unix_date(int(id % 2)) AS ts"
    )
    log = warehouse.day_log("t", df.schema, "ts")

    def measure_peak_memory(label):
        return max(
            stage.peakExecutionMemory()
            for stage in collect_stage_metrics(spark, lambda: log.append(df, label))
        )

    assert measure_peak_memory("x" * 1000) == measure_peak_memory("x") > 0
    assert dict(log.read([1]).groupBy("batch").count().collect()) == {
        "x": 100_000,
        "x" * 1000: 100_000,
    }


def test_large_batch_is_appended_from_files_of_bounded_size(
    spark, monkeypatch, warehouse, tmp_path
):
    file_row_counts = []
    original_append = DayPartitionedLog.append

    def append_spy(log, rows, label):
        file_row_counts.extend(
            pq.read_metadata(path).num_rows for path in rows.inputFiles()
        )
        original_append(log, rows, label)

    monkeypatch.setattr(DayPartitionedLog, "append", append_spy)
    monkeypatch.setattr(loading, "MAX_ROWS_PER_FILE", 100, raising=False)
    lineage_exprs = [
        "TIMESTAMP_NTZ '2024-01-01' AS ingest_ts",
        "'in.csv' AS source_file",
        "id AS rownum_in_file",
    ]
    value_exprs = [
        "string(nullif(id % 101, 0)) AS device_id",
        "'f' AS fingerprint",
        "string(id % 2) AS os",
        "'m' AS model",
    ]
    spark.range(303, numPartitions=1).selectExpr(
        *lineage_exprs, *value_exprs
    ).write.parquet(f"{tmp_path}/raw")
    raw_stream = feed.stream_table(spark, f"{tmp_path}/raw", DEVICES.raw_schema)
    typed_df = loading.maintain_typed_table(
        raw_stream, DEVICES, StreamRunner(warehouse)
    ).result()
    assert dict(typed_df.select("device_id", "os").collect()) == {
        str(n): str(1 - n % 2) for n in range(1, 101)
    }
    assert (max(file_row_counts), warehouse.rejected(DEVICES).read().count()) == (
        100,
        3,
    )
