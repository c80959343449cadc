"""Helpers for running streaming queries that write each micro-batch to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bankloom.sources.feed import FeedSettings
from bankloom.sources.folders import scratch_scope
from bankloom.sources.tables import KeyedTable, Table
from bankloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries and a function that reads its current result."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries have terminated. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            for query in self.queries:
                query.stop()

    def result(self) -> DataFrame:
        """Wait for all input to be processed and return the final result."""
        self.wait()
        return self.read()


@dataclass(frozen=True)
class StreamRunner:
    """Starts queries whose tables and checkpoints are stored in one warehouse, so they resume on restart.

    With a trigger ``interval`` such as ``"1 minute"``, queries keep running. Without one, they process the
    available input and stop. ``feed`` configures the topics they publish and subscribe to.
    """

    warehouse: Warehouse
    interval: str | None = None
    feed: FeedSettings = FeedSettings()

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.warehouse.checkpoint(name))
            .start()
        )

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        commit_table: Table,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch(batch, label)`` for each micro-batch, unless ``commit_table`` already has that label.

        ``commit_table`` must be the last table that ``write_batch`` writes to.
        """

        def write_once(batch: DataFrame, batch_id: int) -> None:
            label = f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            if commit_table.has_label(label):
                # A replayed batch must still be evaluated, since that is what commits the query's state.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(batch.sparkSession):
                write_batch(batch, label)

        return self.start(
            name, df.writeStream.outputMode(mode).foreachBatch(write_once)
        )

    def append(self, name: str, df: DataFrame, table: Table) -> StreamingQuery:
        """Append every row to a table."""
        table.ensure(df.schema)
        return self.each_batch(name, df, table.append, table)

    def upsert(self, name: str, df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert rows into a keyed table. Keys must be unique within a batch, as in the output of an aggregation."""
        table.ensure(df.schema)
        return self.each_batch(name, df, table.apply_changes, table, mode="update")

    def maintain(self, name: str, df: DataFrame, key: Sequence[str]) -> StreamJob:
        """Start a job that upserts rows into the output table ``name``."""
        table = self.warehouse.keyed_output(name, key)
        return StreamJob([self.upsert(name, df, table)], table.read)
