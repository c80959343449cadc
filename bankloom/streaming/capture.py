"""Change data capture for the warehouse: publish an initial snapshot of the typed tables, then their changes."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from bankloom.entities import ENTITIES, Entity
from bankloom.operators import changes
from bankloom.operators.columns import compute_once, union_all
from bankloom.operators.key_filter import KeyFilter
from bankloom.session import run_in_parallel
from bankloom.sources.feed import PARTITION_KEY, FeedSettings, stream_appends
from bankloom.sources.folders import COMPRESSION_OPTIONS, materialize, scratch_scope
from bankloom.sources.tables import MAX_ROWS_PER_FILE, TOMBSTONE_COLUMN
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming.change_feed import publish_messages
from bankloom.streaming.runner import StreamRunner

# Identifies a sorted run: the events one task sorted for one topic partition. Their ``place`` values are contiguous.
_TASK_PARTITION_KEY = (*PARTITION_KEY, "task")


class ChangeCapturePublisher:
    """Publishes a warehouse's typed tables to one feed. Use a distinct ``name`` for each feed.

    A capture diffs the tables against the last published row images and commits the change events to an outbox in
    their final order. Sending them and marking them as published both derive from that commit, and the next run
    completes these steps if this one is interrupted. No message is lost or duplicated, and offsets are stable.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sink: str,
        settings: FeedSettings = FeedSettings(),
        name: str = "feed",
    ):
        self._warehouse = warehouse
        self._sink = sink
        self._settings = settings
        self._name = name
        self._outbox = warehouse.output(f"{name}_outbox")
        self._positions = warehouse.output(f"{name}_positions")
        self._published = warehouse.keyed_output(f"{name}_images", ["topic", "row_key"])
        self._positions.ensure("topic string, partition_no int, offset_no bigint")
        self._published.ensure("topic string, row_key string, row_before string")

    def publish(self, ts_ms: int | None = None) -> None:
        """Publish a full snapshot of each table captured for the first time, and the net changes of the others."""
        self._finish()
        ts_ms = time.time_ns() // 1_000_000 if ts_ms is None else ts_ms
        tables = {
            name.upper(): entity
            for name, entity in ENTITIES.items()
            if name.upper() in self._settings.tables
            and self._warehouse.typed(entity).exists()
        }
        if not tables:
            return
        # A capture's label lists the tables that it snapshots.
        new_tables = set(tables).difference(
            *[label.split("-") for label in self._outbox.labels()]
        )
        label = "-".join([uuid.uuid4().hex[:12], *sorted(new_tables)])
        with scratch_scope(self._warehouse.spark):
            images = [
                self._images(entity, True, ts_ms)
                for table, entity in tables.items()
                if table in new_tables
            ]
            incremental_entities = [
                entity for table, entity in tables.items() if table not in new_tables
            ]
            if incremental_entities:
                images.append(self._stored_suspects(incremental_entities, ts_ms))
            metadata_columns = {"capture": lit(label), "sent_at": localtimestamp()}
            self._outbox.replace(
                self._differences(union_all(images)).withColumns(metadata_columns),
                label,
            )
        self._finish()

    def _images(
        self, entity: Entity, is_initial_snapshot: bool, ts_ms: int
    ) -> DataFrame:
        """Return a table's snapshot events or, on later captures, the row images that may differ, with null ``op``."""
        table, key = entity.name.upper(), [entity.key]
        source = changes.change_source(self._settings.schema, table, ts_ms)
        snapshot = changes.with_json_images(
            changes.snapshot_events(self._warehouse.typed(entity).read(), key, source),
            key,
        )
        if is_initial_snapshot:
            return snapshot
        previous = self._published.read().filter(
            col("topic") == self._settings.topic(table)
        )
        current = snapshot.selectExpr("row_key", "row_after AS row_before")
        changed_keys = KeyFilter.of_differences(
            previous.select(current.columns), current, ["row_key"]
        )
        all_images = union_all([snapshot, previous.select(source, *current.columns)])
        return changed_keys.split(all_images)[0].withColumn(
            "op", lit(None).cast("string")
        )

    def _stored_suspects(self, entities: list[Entity], ts_ms: int) -> DataFrame:
        """Materialize the row images that may differ. Sorting reads them twice, which would rescan the tables."""
        images = run_in_parallel(
            self._warehouse.spark,
            lambda entity: self._images(entity, False, ts_ms),
            entities,
        )
        return materialize(
            union_all(images),
            **COMPRESSION_OPTIONS,
            maxRecordsPerFile=str(MAX_ROWS_PER_FILE),
        )

    def _differences(self, images: DataFrame) -> DataFrame:
        """Build the change events, sequenced by ``place``. One shuffle both pairs the images and sorts them by key."""
        sort_key = [*PARTITION_KEY, "row_key"]
        routed = changes.route_topics(images, self._settings.prefix)
        partition = changes.partition_number(self._settings.partitions)
        # Spark would otherwise drop a constant topic from the grouping key and add a second shuffle.
        routed = compute_once(routed, topic=col("topic"), partition_no=partition)
        merge_aggs = [
            first(name, ignorenulls=True).alias(name)
            for name in ("op", "source", "row_before", "row_after")
        ]
        pairs = routed.repartitionByRange(*sort_key).groupBy(*sort_key).agg(*merge_aggs)
        op = coalesce("op", changes.change_op(col("row_before"), col("row_after")))
        events = (
            pairs.withColumn("op", op)
            .dropna(subset="op")
            .sortWithinPartitions(*sort_key)
        )
        return events.withColumns(
            {"task": spark_partition_id(), "place": monotonically_increasing_id()}
        )

    def _runs(self) -> DataFrame:
        """Return each sorted outbox run with its ``last_offset`` and the ``shift`` from ``place`` to offset."""
        runs = (
            self._outbox.read()
            .groupBy(*_TASK_PARTITION_KEY)
            .agg(count("*").alias("size"), F.max("place").alias("last_place"))
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy(*PARTITION_KEY).orderBy("task")
        )
        runs = runs.join(self._positions.read(), list(PARTITION_KEY), "left")
        runs = runs.withColumn(
            "last_offset", coalesce("offset_no", lit(-1)) + cumulative_size
        )
        return runs.selectExpr(
            *_TASK_PARTITION_KEY, "last_offset", "last_offset - last_place AS shift"
        )

    def _send(self, label: str) -> None:
        """Send the outbox as messages, and only then advance the stored positions that their offsets are based on."""
        spark = self._warehouse.spark
        runs = materialize(self._runs())
        events = stream_appends(
            spark,
            self._outbox.path,
            self._outbox.schema(),
            spark.sparkContext.defaultParallelism,
        )
        pending = events.filter(col("capture") == label).join(
            broadcast(runs), list(_TASK_PARTITION_KEY)
        )
        position = struct(
            *PARTITION_KEY, (col("place") + col("shift")).alias("offset_no")
        )
        pending = pending.withColumn("address", position)
        serialized = changes.to_messages(
            pending, self._settings.prefix, self._settings.partitions
        )
        messages = serialized.select(
            "address.*",
            "sent_at",
            *[col(name).cast("binary") for name in ("msg_key", "msg_value")],
        )
        streams = StreamRunner(self._warehouse, feed=self._settings)
        publish_messages(
            f"{self._name}_outbox", messages, streams, self._sink, grouped=True
        ).wait()
        offsets = self._positions.read().union(
            runs.select(*PARTITION_KEY, "last_offset")
        )
        self._positions.replace(
            offsets.groupBy(*PARTITION_KEY).agg(F.max("offset_no").alias("offset_no")),
            label,
        )

    def _finish(self) -> None:
        """Send the latest capture and mark it as published, if it is still pending. Each step is safe to retry."""
        for label in self._outbox.labels()[-1:]:
            if self._published.has_label(label):
                return
            if not self._positions.has_label(label):
                with scratch_scope(self._warehouse.spark):
                    self._send(label)
            images = self._outbox.read().selectExpr(
                "topic", "row_key", "row_after AS row_before"
            )
            self._published.apply_changes(
                images.withColumn(TOMBSTONE_COLUMN, isnull("row_before")), label
            )
