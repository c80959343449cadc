"""Parquet tables with atomic writes.

Each write goes to a new directory inside the table and is committed by creating an empty marker file. A failed
job therefore leaves the previous version readable, and a table can be overwritten by a query that reads it.
Files are never deleted or renamed, which suits object stores. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from bankloom.operators.columns import SchemaError, named, require_columns
from bankloom.operators.dedupe import last_row_by_key
from bankloom.operators.merge import find_changed_rows, merge_upsert
from bankloom.sources.folders import (
    COMPRESSION_OPTIONS,
    NO_SUCCESS_MARKER_OPTIONS,
    Folder,
    materialize,
)

TOMBSTONE_COLUMN = "__removed"
# Spark assigns files to tasks by byte size, which is a poor proxy for row count when data compresses well.
MAX_ROWS_PER_FILE = 500_000

_COMMIT_COLUMN = "__commit"
_SCHEMA_FILE = "_schema.json"
_CREATE = "create"
_REPLACE = "replace"
_APPEND = "append"
_CHANGE = "change"


def _get_commit_type(commit: str) -> str:
    return commit.split(".")[1]


def _encode_label(label: str) -> str:
    return quote(label, safe="").replace(".", "%2E").replace("%", "+")


class Table:
    """A table that supports atomic appends and overwrites.

    A write can have a ``label``, such as a run or batch ID, so a restarted job can skip committed writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._markers = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return bool(self._markers.names())

    def is_new(self) -> bool:
        """Return whether the table has no data commits yet."""
        return all(
            _get_commit_type(commit) == _CREATE for commit in self._markers.names()
        )

    def labels(self) -> list[str]:
        """Return the labels of all labeled commits, oldest first."""
        return [
            unquote(label.replace("+", "%"))
            for commit in self._markers.names()
            if (label := commit.split(".")[2])
        ]

    def has_label(self, label: str) -> bool:
        return bool(self._labelled(label))

    def ensure(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist. An existing table keeps its schema."""
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(self._next_commit(_CREATE, ""), parsed_schema)

    def schema(self) -> StructType:
        return self._schema_of(self._live_commits())

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot, for readers outside Spark."""
        return [self._folder(commit) for commit in self._live_commits()]

    def superseded_folders(self) -> list[str]:
        """Return the directories of earlier versions, which can be deleted once no reader needs them."""
        return [
            self._folder(commit)
            for commit in self._markers.names()[: -len(self._live_commits())]
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commits = self._live_commits()
        return self._scan(commits, self._schema_of(commits)).drop(_COMMIT_COLUMN)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._write(df, _REPLACE, label)

    def compact(self) -> None:
        """Rewrite the table as a single commit to speed up reads after many small writes."""
        self.replace(self.read())

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, matching columns by name. Missing columns become null; unknown ones raise ``SchemaError``."""
        self.ensure(df.schema)
        self._write(self._fit(df, self.schema()), _APPEND, label)

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Append idempotently, using ``label`` as the idempotency key, and return the rows committed under it."""
        if not self.has_label(label):
            self.append(df, label)
        return self.read_labelled(label)

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows committed with ``label``."""
        return self._scan(self._labelled(label), self.schema()).drop(_COMMIT_COLUMN)

    def _labelled(self, label: str) -> list[str]:
        return [
            commit
            for commit in self._markers.names()
            if commit.split(".")[2] == _encode_label(label)
        ]

    def _folder(self, commit: str) -> str:
        return f"{self.path}/{_COMMIT_COLUMN}={commit}"

    def _live_commits(self) -> list[str]:
        """Return the latest create or replace commit and all subsequent commits."""
        commits = self._markers.names()
        if not commits:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return commits[
            max(
                i
                for i, commit in enumerate(commits)
                if _get_commit_type(commit) in (_CREATE, _REPLACE)
            ) :
        ]

    def _schema_of(self, commits: list[str]) -> StructType:
        return StructType.fromJson(
            json.loads(
                Folder(self.spark, self._folder(commits[0])).read_text(_SCHEMA_FILE)
            )
        )

    def _scan(self, commits: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_COMMIT_COLUMN, StringType())])
        )
        df = reader.option("basePath", self.path).parquet(
            *[self._folder(commit) for commit in commits]
        )
        # Spark moves partition columns to the end.
        has_schema_order = df.columns == [*schema.names, _COMMIT_COLUMN]
        return (
            df
            if has_schema_order
            else df.select(*[named(name) for name in schema.names], _COMMIT_COLUMN)
        )

    def _fit(self, df: DataFrame, schema: StructType) -> DataFrame:
        input_cols = df.columns
        unknown_cols = [name for name in input_cols if name not in schema.names]
        if unknown_cols:
            raise SchemaError(f"{self.path} has no columns {', '.join(unknown_cols)}")
        if df.schema.toNullable() == schema.toNullable():
            return df
        values = [
            named(name) if name in input_cols else lit(None) for name in schema.names
        ]
        return df.select(
            [
                value.cast(field.dataType).alias(field.name)
                for value, field in zip(values, schema)
            ]
        )

    def _next_commit(self, commit_type: str, label: str) -> str:
        """Return ``<number>.<type>.<label>.<random>``. The suffix stops a retry colliding with a failed attempt."""
        return f"{len(self._markers.names()):010d}.{commit_type}.{_encode_label(label)}.{uuid.uuid4().hex[:8]}"

    def _write(self, df: DataFrame, commit_type: str, label: str) -> None:
        commit = self._next_commit(commit_type, label)
        writer = df.write.options(
            **NO_SUCCESS_MARKER_OPTIONS,
            **COMPRESSION_OPTIONS,
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
        )
        writer.partitionBy(*self.partition_by).parquet(self._folder(commit))
        self._publish(commit, df.schema)

    def _publish(self, commit: str, schema: StructType) -> None:
        Folder(self.spark, self._folder(commit)).write_text(
            _SCHEMA_FILE, schema.toNullable().json()
        )
        self._markers.write_text(commit, "")


class KeyedTable(Table):
    """A table with one row per primary key. Key columns are never null."""

    MAX_PENDING_CHANGES = 16

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = tuple(key)

    def read(self) -> DataFrame:
        commits = self._live_commits()
        schema = self._schema_of(commits)
        change_commits = [
            commit for commit in commits if _get_commit_type(commit) == _CHANGE
        ]
        base_df = self._scan(
            [commit for commit in commits if commit not in change_commits], schema
        ).drop(_COMMIT_COLUMN)
        if not change_commits:
            return base_df
        if all(_get_commit_type(commit) in (_CREATE, _CHANGE) for commit in commits):
            # The base is empty. Making that explicit lets Spark eliminate the join and a second scan of the changes.
            base_df = base_df.limit(0)
        changes_df = self._scan(change_commits, self._with_removed(schema))
        if len(change_commits) > 1:
            # Keys are unique within a commit, so a map-side sort before the shuffle would save almost nothing.
            versioned_df = changes_df.withColumn(
                _COMMIT_COLUMN, substring_index(_COMMIT_COLUMN, ".", 1).cast("bigint")
            )
            changes_df = last_row_by_key(
                versioned_df.repartition(*self.key), self.key, [_COMMIT_COLUMN]
            )
        merged_df = merge_upsert(
            base_df.withColumn(TOMBSTONE_COLUMN, lit(False)),
            changes_df.drop(_COMMIT_COLUMN),
            self.key,
        )
        return merged_df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Update matched rows and insert new keys by rewriting the table (copy-on-write). Suited to large loads."""
        self.ensure(df.schema)
        schema = self.schema()
        df = self._fit(require_columns(df, schema.names, "The upsert"), schema)
        self.replace(
            df if self.is_new() else merge_upsert(self.read(), df, self.key), label
        )

    def upsert_differences(self, df: DataFrame, label: str = "") -> DataFrame:
        """Like ``upsert``, but write only new or changed rows. Suited to loads that are mostly unchanged.

        Returns the keys of the written rows with ``row_before`` and ``row_after``.
        """
        self.ensure(df.schema)
        schema = self.schema()
        df = self._fit(require_columns(df, schema.names, "The upsert"), schema)
        diff_df = materialize(
            find_changed_rows(self.read(), df, self.key).filter(
                col("row_after").isNotNull()
            )
        )
        self.apply_changes(diff_df.select("row_after.*"), label)
        return diff_df

    def apply_changes(self, changes_df: DataFrame, label: str = "") -> None:
        """Upsert rows, and delete those flagged in the optional ``TOMBSTONE_COLUMN``, without rewriting the table.

        Changes are stored as separate commits and merged on read, which suits small micro-batches. The table is
        only compacted once they exceed half its base size, so rewrite cost stays linear in the change volume.
        """
        self.ensure(changes_df.drop(TOMBSTONE_COLUMN).schema)
        commit_sizes = (Folder(self.spark, path).size() for path in self.folders())
        if len(self._live_commits()) % self.MAX_PENDING_CHANGES == 1 and next(
            commit_sizes
        ) < 2 * sum(commit_sizes):
            self.compact()
        changes_df = (
            changes_df
            if TOMBSTONE_COLUMN in changes_df.columns
            else changes_df.withColumn(TOMBSTONE_COLUMN, lit(False))
        )
        self._write(
            self._fit(changes_df, self._with_removed(self.schema())), _CHANGE, label
        )

    @staticmethod
    def _with_removed(schema: StructType) -> StructType:
        return StructType([*schema, StructField(TOMBSTONE_COLUMN, BooleanType())])
