"""Readers for a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankloom.entities import LINEAGE_COLUMNS, Entity
from bankloom.operators.columns import require_columns
from bankloom.sources.tables import Table
from bankloom.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a full table from a catalog name, a Parquet path, or a ``Table`` path."""
    if "/" not in source:
        return spark.table(source)
    table = Table(spark, source)
    return table.read() if table.exists() else spark.read.parquet(source)


class Dataset:
    """Input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory of files.

    The folder may also be a warehouse, in which case its raw tables are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, folder)

    def path(self, name: str) -> str:
        return f"{self.warehouse.root}/{name}.parquet"

    def raw(self, entity: Entity) -> DataFrame:
        """Read an entity's raw rows: the lineage columns followed by its source columns as strings."""
        table_name = f"raw_{entity.name}"
        columns = [*LINEAGE_COLUMNS, *entity.raw_columns]
        raw_table = self.warehouse.raw(entity)
        df = raw_table.read() if raw_table.exists() else self._read(table_name)
        return require_columns(df, columns, table_name).select(columns)

    def file_lines(self) -> DataFrame:
        """Read the archive of delivered files, one row per physical line."""
        return self._read("file_lines")

    def change_events(self) -> DataFrame:
        """Read the change data capture (CDC) events from the source database."""
        return self._read("change_events")

    def feed_messages(self) -> DataFrame:
        """Read the archive of published change messages."""
        return self._read("feed_messages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
