"""Tests for table writes, scratch storage and checkpointing."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error
from bankloom.operators.columns import SchemaError
from bankloom.plans.cleaning import sql
from bankloom.session import run_in_parallel
from bankloom.sources.dataset import scan_table
from bankloom.sources.folders import (
    CHECKPOINT_DIR_KEY,
    Folder,
    IterationCheckpointer,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from bankloom.sources.tables import TOMBSTONE_COLUMN, KeyedTable
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "id string, value string")


def test_existing_table_preserves_its_schema(spark, warehouse, rows):
    table = warehouse.output("t")
    table.ensure("value string, id string, note string")
    table.ensure("other int")
    assert table.read().collect() == []
    table.append(rows(("1", "a")))
    table.append(rows(("1", "a")))
    assert scan_table(spark, table.path).collect() == [("a", "1", None)] * 2
    with pytest.raises(SchemaError, match="surplus"):
        table.append(rows(("2", "b")).withColumn("surplus", lit(1)))


def test_failed_write_preserves_previous_snapshot(warehouse, rows):
    table = warehouse.keyed_output("t", ["id"])
    table.upsert(rows(("1", "a")))
    with pytest.raises(SparkRuntimeException):
        table.upsert(rows(("2", "b")).withColumn("value", raise_error("stopped")))
    assert table.read().collect() == [("1", "a")]
    snapshot_df = table.read()
    table.upsert(rows(("1", None), ("2", "b")))
    assert_same_rows(table.read().collect(), [("1", None), ("2", "b")])
    assert snapshot_df.collect() == [("1", "a")]


def test_append_once_is_idempotent(warehouse, rows):
    table = warehouse.output("t", partition_by=["id"])
    table.append_once(rows(("0", "z")), "run/1")
    for _ in range(2):
        assert table.append_once(rows(("1", "a")), "run/1.2").collect() == [("1", "a")]
    assert table.read().count() == 2


def test_changes_apply_in_order_across_compaction(monkeypatch, warehouse, rows):
    monkeypatch.setattr(KeyedTable, "MAX_PENDING_CHANGES", 2)
    table = warehouse.keyed_output("t", ["id"])
    expected = {}
    for key, value in [("1", "a"), ("2", "b"), ("1", None), ("2", "c"), ("1", "d")]:
        table.apply_changes(
            rows((key, value)).withColumn(TOMBSTONE_COLUMN, lit(value is None))
        )
        expected[key] = value
        assert_same_rows(
            table.read().collect(), [pair for pair in expected.items() if pair[1]]
        )
    assert (len(table.folders()), len(table.superseded_folders())) == (2, 6)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(path).path.startswith(urlparse(checkpoint_dir).path) for path in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [files] = run_in_parallel(
            spark, lambda df: materialize(df).inputFiles(), [outer_df]
        )
    assert not any(Path(urlparse(path).path).exists() for path in files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_publish_text_is_atomic(spark, monkeypatch, tmp_path):
    def fail_mid_write(folder, name, content, original_write=Folder.write_bytes):
        original_write(folder, name, content[:2])
        raise InterruptedError

    folder = Folder(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folder, "write_bytes", partial(fail_mid_write, folder))
        folder.publish_text("state", "first")
    assert folder.names() == []
    folder.publish_text("state", "second")
    with pytest.raises(FileExistsError):
        folder.publish_text("state", "third")
    assert (folder.names(), folder.read_text("state")) == (["state"], "second")


def test_iteration_checkpointer_deletes_only_its_own_superseded_checkpoints(spark):
    checkpointer = IterationCheckpointer(spark)
    input_df = materialize(spark.range(3))
    first_df = checkpointer.store(
        input_df.selectExpr("id + 1 AS id"), replacing=[input_df]
    )
    second_df = checkpointer.store(
        first_df.selectExpr("id * 2 AS id"), replacing=[first_df]
    )
    assert sorted(row.id for row in second_df.collect()) == [2, 4, 6]
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (input_df, first_df, second_df)
    ]
    assert files_exist == [True, False, True]


def test_upsert_differences_writes_changed_and_new_rows_without_deleting(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    table.upsert(spark.sql("VALUES (1, 'same'), (2, 'old'), (3, 'absent') t(id, name)"))
    changes_df = table.upsert_differences(
        spark.sql("VALUES (1, 'same'), (2, NULL), (4, 'new') t(id, name)")
    )
    assert sorted(changes_df.collect()) == [
        (2, (2, "old"), (2, None)),
        (4, None, (4, "new")),
    ]
    assert sorted(table.read().collect()) == [
        (1, "same"),
        (2, None),
        (3, "absent"),
        (4, "new"),
    ]
