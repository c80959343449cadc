"""The directory layout for all job outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bankloom.entities import LINEAGE_COLUMNS, Entity
from bankloom.session import apply_defaults
from bankloom.sources.day_log import DayPartitionedLog
from bankloom.sources.folders import new_scratch_path
from bankloom.sources.tables import KeyedTable, Table


class Warehouse:
    """A root directory with one subdirectory per table type, so jobs cannot overwrite each other's tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space, deleted with the enclosing scratch scope or at exit."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def raw(self, entity: Entity) -> Table:
        """Return the table of all ingested records for an entity, as strings with lineage columns."""
        return Table(self.spark, f"{self.root}/raw/{entity.name}")

    def staging(self, name: str) -> Table:
        """Return the table holding an entity's latest full export, as strings."""
        return Table(self.spark, f"{self.root}/staging/{name}")

    def typed(self, entity: Entity) -> KeyedTable:
        """Return an entity's cleaned table, with one row per business key."""
        return KeyedTable(self.spark, f"{self.root}/typed/{entity.name}", [entity.key])

    def rejected(self, entity: Entity) -> KeyedTable:
        """Return the table of raw rows rejected during cleaning, with their rejection reasons."""
        return KeyedTable(
            self.spark, f"{self.root}/quarantine/typed_{entity.name}", LINEAGE_COLUMNS
        )

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for lines, events or messages that could not be parsed."""
        return Table(self.spark, f"{self.root}/quarantine/{name}")

    def output(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return an output table, such as a report, log or feed."""
        return Table(self.spark, f"{self.root}/output/{name}", partition_by)

    def keyed_output(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return an output table that is updated incrementally by key."""
        return KeyedTable(self.spark, f"{self.root}/output/{name}", key)

    def day_log(
        self, name: str, schema: StructType, time_col: str
    ) -> DayPartitionedLog:
        """Return a log of the rows a stream has processed, partitioned by the day of ``time_col``."""
        return DayPartitionedLog(
            self.spark, f"{self.root}/logs/{name}", schema, time_col
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def new_model(self, name: str) -> str:
        """Return the path for the next version of a model. Versions sort by creation time."""
        return f"{self.root}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output table with ``df`` and read it back."""
        table = self.output(name, partition_by)
        table.replace(df)
        return table.read()
