"""Incremental file ingestion and streaming maintenance of the typed tables."""

from __future__ import annotations

import re
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
)

from bankloom.entities import ENTITIES, LINEAGE_COLUMNS, Entity
from bankloom.functions.text import normalize_code
from bankloom.operators.columns import union_all
from bankloom.operators.dedupe import DedupePolicy, deduplicate_by_key
from bankloom.operators.key_filter import KeyFilter
from bankloom.plans.cleaning.jobs import (
    get_child_rows,
    get_raw_history,
    parent_join_key,
    rebuild_keys,
)
from bankloom.plans.cleaning.rows import (
    CheckedCleaning,
    Cleaning,
    has_violation,
    drop_lineage,
)
from bankloom.plans.loading.landing import RAW_STEMS, land_lines
from bankloom.session import run_in_parallel
from bankloom.sources.day_log import to_epoch_day, collect_distinct_days
from bankloom.sources.delimited import DELIVERY_KEY, file_stem, read_lines
from bankloom.sources.folders import materialize, scratch_scope
from bankloom.sources.tables import MAX_ROWS_PER_FILE, TOMBSTONE_COLUMN
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming.runner import StreamJob, StreamRunner


def ingest_new_files(
    inbox: str,
    entity: Entity,
    streams: StreamRunner,
    manifest: DataFrame | None = None,
    files_per_batch: int = 1000,
    multi_line: bool = False,
) -> StreamJob:
    """Watch a directory and ingest each delivery of an entity's files once, as it arrives.

    A delivery is identified by its path and modification time, so an overwritten file is ingested again. Spark's
    file source tracks only the path, so each trigger instead lists the directory and compares it with the
    processed deliveries. If a transfer service stores each delivery in its own directory, as one file or several
    parts, pass a ``manifest`` that maps each ``folder`` to its ``source_file`` and ``delivered_at``.
    """
    spark = streams.warehouse.spark
    warehouse = streams.warehouse
    stem = RAW_STEMS[entity.name]
    table = warehouse.raw(entity)
    processed = warehouse.output(f"{entity.name}_deliveries")
    table.ensure(entity.raw_schema)
    processed.ensure("path string, modified bigint")

    def list_deliveries() -> DataFrame:
        if manifest is not None:
            entries = manifest.filter(file_stem("source_file") == stem)
            return entries.select(
                concat(lit(f"{inbox}/"), "folder").alias("path"),
                lit(0).alias("modified"),
            )
        files = spark.read.format("binaryFile").load(
            inbox, recursiveFileLookup=True, pathGlobFilter=f"{stem}*"
        )
        return files.filter(file_stem("path") == stem).selectExpr(
            "path", "unix_millis(modificationTime) AS modified"
        )

    @scratch_scope(spark)
    def ingest_next_batch() -> bool:
        pending = list_deliveries().join(
            processed.read(), ["path", "modified"], "left_anti"
        )
        batch = materialize(pending.orderBy("modified", "path").limit(files_per_batch))
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in batch.collect()]
        if paths:
            lines = read_lines(
                spark, {entity.name: paths}, multi_line, in_parts=manifest is not None
            )
            if manifest is not None:
                folder = substring_index("source_file", "/", -1)
                lines = (
                    lines.withColumn("folder", folder)
                    .drop(*DELIVERY_KEY)
                    .join(manifest, "folder")
                    .drop("folder")
                )
            land_lines(lines, [entity], warehouse)
            processed.append(batch)
        return len(paths) == files_per_batch

    def ingest_all_pending(*_: object) -> None:
        while ingest_next_batch():
            continue

    ticks = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    # The deliveries table tracks progress, so the trigger stream can use a temporary checkpoint.
    trigger_runner = StreamRunner(Warehouse.temporary(spark), streams.interval)
    return StreamJob(
        [
            trigger_runner.start(
                "ticks", ticks.writeStream.foreachBatch(ingest_all_pending)
            )
        ],
        table.read,
    )


def _build_key_arrival_state(raw: DataFrame, key: str) -> DataFrame:
    """Build fixed-size state for each key: its row count (``arrivals``) and the days its rows were ingested.

    The days are encoded as the range ``first_day`` to ``last_day`` plus the bitmask ``day_bits``, in which each
    day sets bit ``day % 64``.
    """
    arrivals = raw.select(
        normalize_code(key).alias(key), to_epoch_day("ingest_ts").alias("day")
    )
    return arrivals.groupBy(key).agg(
        count("*").alias("arrivals"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        bit_or(expr("shiftleft(1L, pmod(day, 64))")).alias("day_bits"),
    )


def _collect_arrival_days(keys: DataFrame) -> set[int]:
    """Return the possible ingestion days encoded in these rows of ``_build_key_arrival_state``."""
    day_ranges = keys.select("first_day", "last_day", "day_bits").distinct()
    days = day_ranges.withColumn("day", explode(sequence("first_day", "last_day")))
    return collect_distinct_days(
        days.filter(getbit("day_bits", pmod("day", 64)) == 1), col("day")
    )


def maintain_typed_table(
    raw: DataFrame, entity: Entity, streams: StreamRunner
) -> StreamJob:
    """Incrementally update an entity's typed table to match a full rebuild from all raw rows so far.

    Versions are ordered by lineage, never by the batch they arrived in. A child entity is validated against the
    parent's typed table as of job start; use ``maintain_parent_child_tables`` to stream both.
    """
    warehouse = streams.warehouse
    table = streams.warehouse.typed(entity)
    name = f"typed_{entity.name}"
    table.ensure(entity.schema)
    parents = warehouse.typed(ENTITIES[entity.parent]).read() if entity.parent else None
    cleaning = Cleaning(raw, entity, parents)
    rejected = warehouse.rejected(entity)
    rejected.ensure(cleaning.rejected_rows.schema)

    def write_records(records: DataFrame, label: str) -> None:
        if cleaning.record_checks:
            records = materialize(records)
            warehouse.quarantine(f"merged_{entity.name}").append_once(
                cleaning.rejected_records(records), label
            )
        is_rejected = has_violation(cleaning.record_checks)
        table.apply_changes(
            records.select(*entity.columns, is_rejected.alias(TOMBSTONE_COLUMN)), label
        )

    def resolve_versions(updates: DataFrame, label: str) -> None:
        # Cap the file size: each task that logs these rows sorts its whole input, and a row group cannot be split.
        updates = materialize(updates, maxRecordsPerFile=str(MAX_ROWS_PER_FILE))
        key = [entity.key]
        batch = CheckedCleaning(
            updates.filter(col("arrivals").isNull()), entity, parents
        )
        new_versions = batch.versions.select(*LINEAGE_COLUMNS, *entity.columns)
        key_state = updates.dropna(subset=[*key, "arrivals"])
        version_log = warehouse.day_log(
            f"{entity.name}_versions", new_versions.schema, "ingest_ts"
        )
        steps = [
            partial(KeyFilter.of, key_state.filter(col("arrivals") > 1), key),
            partial(_collect_arrival_days, key_state),
            partial(version_log.append, new_versions, label),
        ]
        if not rejected.has_label(label):
            steps.append(partial(rejected.apply_changes, batch.rejected_rows, label))
        duplicate_keys, days, *_ = run_in_parallel(warehouse.spark, call, steps)
        duplicate_rows, unique_rows = duplicate_keys.split(new_versions)
        history = duplicate_keys.split(version_log.read(days).drop("batch"))[0].join(
            duplicate_rows, key, "left_semi"
        )
        table.apply_changes(
            drop_lineage(
                unique_rows.unionByName(
                    deduplicate_by_key(history, key, LINEAGE_COLUMNS, entity.policy)
                )
            ),
            label,
        )

    if entity.policy is DedupePolicy.LAST_DISTINCT:
        # This policy needs a key's full version history. That is unbounded, so it is stored in a log, and the
        # streaming state only tracks which keys have multiple rows there, and on which days.
        updates = union_all(
            [cleaning.checked_rows, _build_key_arrival_state(raw, entity.key)]
        )
        return StreamJob(
            [streams.each_batch(name, updates, resolve_versions, table, "update")],
            table.read,
        )
    upsert_query = streams.each_batch(
        name, cleaning.records, write_records, table, mode="update"
    )
    quarantine_query = streams.upsert(
        f"rejected_{entity.name}", cleaning.rejected_rows, rejected
    )
    return StreamJob([upsert_query, quarantine_query], table.read)


def _build_parent_child_state(
    raw_parents: DataFrame, raw: DataFrame, entity: Entity
) -> DataFrame:
    """Build one state row per parent or child ``key``, with the ingestion days of the rows that reference it.

    ``parent_days`` and ``child_days`` hold the days of parent and child rows respectively. ``has_moved`` is true
    for a child whose rows reference more than one parent.
    """
    day = to_epoch_day("ingest_ts")
    foreign_key = parent_join_key(entity)
    parent_key = normalize_code(ENTITIES[entity.parent].key)
    child_key = normalize_code(entity.key)
    key_references = [
        raw_parents.select(lit(True), parent_key, day).toDF(
            "is_parent", "key", "parent_day"
        ),
        raw.select(lit(True), foreign_key, day).toDF("is_parent", "key", "child_day"),
        raw.select(lit(False), child_key, day, foreign_key).toDF(
            "is_parent", "key", "child_day", "link"
        ),
    ]
    return (
        union_all(key_references)
        .dropna(subset="key")
        .groupBy("is_parent", "key")
        .agg(
            collect_set("parent_day").alias("parent_days"),
            collect_set("child_day").alias("child_days"),
            (F.min("link") != F.max("link")).alias("has_moved"),
        )
    )


def maintain_parent_child_tables(
    raw_parents: DataFrame, raw: DataFrame, entity: Entity, streams: StreamRunner
) -> StreamJob:
    """Maintain the typed tables of an entity and its parent from the raw streams of both.

    An orphan row is quarantined until its parent is accepted, and is quarantined again if the parent is later
    rejected. Each batch rebuilds the keys it contains and the children of the parents it affects.

    Raw rows are stored in logs partitioned by day, and the streaming state tracks which days a batch must read.
    A parent's days cover all rows of its children unless a child has changed parent; a side table tracks the days
    of those children.
    """
    warehouse = streams.warehouse
    parent = ENTITIES[entity.parent]
    logs = {
        target: warehouse.day_log(f"{target.name}_seen", target.raw_schema, "ingest_ts")
        for target in (parent, entity)
    }
    for target in logs:
        warehouse.typed(target).ensure(target.schema)
    reparented_table = warehouse.keyed_output(f"{entity.name}_moved", ["key"])
    reparented_table.ensure("key string, child_days array<int>")
    raw_streams = [
        df.select(struct(*target.raw_schema.names).alias(target.name))
        for target, df in zip(logs, (raw_parents, raw))
    ]

    def write_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        new_rows = {
            target: batch.dropna(subset=target.name).select(f"{target.name}.*")
            for target in logs
        }
        writes = [
            partial(log.append, new_rows[target], label) for target, log in logs.items()
        ]
        writes.append(
            partial(
                reparented_table.apply_changes,
                batch.filter("has_moved").select("key", "child_days"),
                label,
            )
        )
        run_in_parallel(warehouse.spark, call, writes)

        def rebuild(
            target: Entity, affected_rows: DataFrame, days: set[int]
        ) -> DataFrame:
            history = get_raw_history(
                affected_rows, logs[target].read(days).drop("batch"), target
            )
            return rebuild_keys(
                history.union(new_rows[target]).distinct(), target, warehouse, label
            )

        # A parent that is only referenced by new child rows has not changed, so its days need not be read.
        parent_state = batch.filter("is_parent").join(
            new_rows[parent], col("key") == normalize_code(parent.key), "left_semi"
        )
        parents = rebuild(
            parent,
            new_rows[parent],
            collect_distinct_days(parent_state, explode("parent_days")),
        )
        days = collect_distinct_days(
            parent_state.union(batch.filter("NOT is_parent")), explode("child_days")
        )
        affected_rows = materialize(
            new_rows[entity].union(
                get_child_rows(parents, logs[entity].read(days).drop("batch"), entity)
            )
        )
        reparented = reparented_table.read().join(
            affected_rows, col("key") == normalize_code(entity.key), "left_semi"
        )
        rebuild(
            entity,
            affected_rows,
            days | collect_distinct_days(reparented, explode("child_days")),
        )

    name = f"typed_{parent.name}_and_{entity.name}"
    updates = union_all(
        [*raw_streams, _build_parent_child_state(raw_parents, raw, entity)]
    )
    query = streams.each_batch(
        name, updates, write_batch, warehouse.rejected(entity), "update"
    )
    return StreamJob([query], warehouse.typed(entity).read)
