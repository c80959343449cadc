"""Jobs that clean raw tables and upsert the results into typed tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    when,
)

from bankloom.entities import ENTITIES, LINEAGE_COLUMNS, Entity
from bankloom.functions.text import code_or_none, normalize_code
from bankloom.functions.times import epoch
from bankloom.operators.columns import union_all
from bankloom.operators.merge import merge_with_actions
from bankloom.operators.rules import check_primary_key
from bankloom.plans.cleaning.rows import UNKNOWN_PARENT, Cleaning, StoredCleaning
from bankloom.session import run_in_parallel
from bankloom.sources.dataset import Dataset
from bankloom.sources.folders import materialize
from bankloom.sources.tables import TOMBSTONE_COLUMN, KeyedTable
from bankloom.sources.warehouse import Warehouse

Upsert = Callable[[KeyedTable, DataFrame, str], object]


class RejectedRowsError(ValueError):
    """Raised when a row fails validation in strict mode."""


class DuplicateKeyError(ValueError):
    """Raised when a typed table contains a duplicate key."""


def require_no_rejects(cleaning: Cleaning) -> None:
    """Raise ``RejectedRowsError`` with details of the earliest rejected row, if there is one."""
    first_rejected = (
        cleaning.rejected.select(*LINEAGE_COLUMNS, "reasons")
        .orderBy(*LINEAGE_COLUMNS)
        .first()
    )
    if first_rejected:
        raise RejectedRowsError(
            f"{cleaning.entity.name}: row {first_rejected.rownum_in_file} of {first_rejected.source_file}, "
            f"loaded at {first_rejected.ingest_ts}, breaks {', '.join(first_rejected.reasons)}"
        )


def _create_stored_cleaning(
    raw: DataFrame, entity: Entity, warehouse: Warehouse
) -> StoredCleaning:
    parents = warehouse.typed(ENTITIES[entity.parent]).read() if entity.parent else None
    return StoredCleaning(raw, entity, parents)


def update_quarantine(
    cleaning: StoredCleaning, warehouse: Warehouse, label: str = ""
) -> None:
    """Upsert rejected rows into the quarantine table and delete reprocessed rows that are no longer rejected."""
    table = warehouse.rejected(cleaning.entity)
    if table.is_new():
        table.upsert(cleaning.rejected, label)
        return
    rejected = materialize(cleaning.rejected)
    quarantined = table.read().select(*LINEAGE_COLUMNS)
    changes = [rejected.withColumn(TOMBSTONE_COLUMN, lit(False))]
    # If every quarantined row is rejected again, there is nothing to delete, so skip scanning a large table.
    if not (
        cleaning.is_large
        and quarantined.join(rejected, list(LINEAGE_COLUMNS), "left_anti").isEmpty()
    ):
        reprocessed = quarantined.join(
            cleaning.all_rows, list(LINEAGE_COLUMNS), "left_semi"
        )
        changes.append(
            reprocessed.join(rejected, list(LINEAGE_COLUMNS), "left_anti").withColumn(
                TOMBSTONE_COLUMN, lit(True)
            )
        )
    table.apply_changes(union_all(changes), label)


def _write_cleaning_results(
    cleaning: StoredCleaning,
    warehouse: Warehouse,
    strict: bool,
    run_id: str,
    upsert: Upsert | None = None,
) -> DataFrame:
    if strict:
        require_no_rejects(cleaning)
    table = warehouse.typed(cleaning.entity)
    table.ensure(cleaning.entity.schema)
    writes = {
        table: partial(
            upsert or KeyedTable.upsert,
            table,
            cleaning.stored_typed if upsert else cleaning.typed,
        ),
        warehouse.rejected(cleaning.entity): partial(
            update_quarantine, cleaning, warehouse
        ),
    }
    pending = [
        write
        for target, write in writes.items()
        if not (run_id and target.has_label(run_id))
    ]
    run_in_parallel(warehouse.spark, lambda write: write(run_id), pending)
    return table.read()


def clean_entity(
    raw: DataFrame,
    entity: Entity,
    warehouse: Warehouse,
    strict: bool = False,
    run_id: str = "",
) -> DataFrame:
    """Clean raw rows in one scan, quarantine the rejected ones, upsert the rest, and return the typed table.

    The entity's parent must have been cleaned into the same warehouse. A ``strict`` run writes nothing if
    any row is rejected. The job is idempotent, and a rerun with the same ``run_id`` skips writes that were
    already committed.
    """
    return _write_cleaning_results(
        _create_stored_cleaning(raw, entity, warehouse), warehouse, strict, run_id
    )


def merge_increment(
    new_rows: DataFrame, entity: Entity, warehouse: Warehouse
) -> DataFrame:
    """Clean and merge an incremental batch into the typed table, and return the table with each row's ``action``.

    Only changed rows are written. Under a last-write-wins policy, the result matches a full refresh. Other
    deduplication policies need each key's full history, so pass the output of ``get_raw_history`` for those.
    """
    cleaning = _create_stored_cleaning(new_rows, entity, warehouse)
    key_columns = [entity.key]
    table = warehouse.typed(entity)
    table.ensure(entity.schema)
    steps = [
        partial(materialize, cleaning.typed),
        partial(update_quarantine, cleaning, warehouse),
    ]
    source, _ = run_in_parallel(warehouse.spark, call, steps)
    affected_rows = materialize(
        merge_with_actions(
            table.read().join(source, key_columns, "left_semi"), source, key_columns
        )
    )
    table.apply_changes(
        affected_rows.filter(col("action") != "unchanged").drop("action")
    )
    merged = table.read()
    duplicate = check_primary_key(merged, key_columns).first()
    if duplicate:
        raise DuplicateKeyError(
            f"{table.path} holds {duplicate[entity.key]} {duplicate.row_count} times"
        )
    return merged.join(
        affected_rows.select(*key_columns, "action"), key_columns, "left"
    ).fillna("untouched", "action")


def get_raw_history(new_rows: DataFrame, raw: DataFrame, entity: Entity) -> DataFrame:
    """Return all raw rows for the keys in ``new_rows``, which is enough to rebuild their typed rows.

    The join is null-safe, so new rows with a null key still reach the quarantine table.
    """
    affected_keys = materialize(
        new_rows.select(normalize_code(entity.key).alias("touched")).distinct()
    )
    return raw.join(
        affected_keys,
        normalize_code(entity.key).eqNullSafe(col("touched")),
        "left_semi",
    )


def parent_join_key(entity: Entity) -> Column:
    """Return the cleaned foreign key that joins a raw row of ``entity`` to its parent."""
    return code_or_none(nullif(ENTITIES[entity.parent].key, lit("")))


def get_child_rows(parents: DataFrame, raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows of ``entity`` that reference one of the cleaned ``parents``."""
    parent_keys = parents.select(col(ENTITIES[entity.parent].key).alias("parent"))
    return raw.join(parent_keys, parent_join_key(entity) == col("parent"), "left_semi")


def reprocess_orphan_rows(parent: Entity, warehouse: Warehouse) -> None:
    """Rebuild the keys of quarantined orphan rows whose ``parent`` record now exists in the warehouse."""
    for child in ENTITIES.values():
        if (
            child.parent == parent.name
            and warehouse.rejected(child).exists()
            and warehouse.raw(child).exists()
        ):
            rejected = warehouse.rejected(child).read()
            orphans = rejected.filter(
                array_contains("reasons", f"{parent.key}:{UNKNOWN_PARENT}")
            )
            matched = materialize(
                get_child_rows(warehouse.typed(parent).read(), orphans, child)
            )
            if not matched.isEmpty():
                rebuild_keys(
                    get_raw_history(matched, warehouse.raw(child).read(), child),
                    child,
                    warehouse,
                )


def rebuild_keys(
    history: DataFrame, entity: Entity, warehouse: Warehouse, label: str = ""
) -> DataFrame:
    """Rebuild typed rows from their keys' full raw ``history``, then update the quarantine and return those keys.

    Unlike an upsert, this deletes keys that no longer have a valid row.
    """
    cleaning = _create_stored_cleaning(history, entity, warehouse)
    keys = cleaning.all_rows.select(entity.key).dropna().distinct()
    changes = keys.join(
        cleaning.typed.withColumn(TOMBSTONE_COLUMN, lit(False)), entity.key, "left"
    )
    warehouse.typed(entity).apply_changes(changes.fillna(True, TOMBSTONE_COLUMN), label)
    update_quarantine(cleaning, warehouse, label)
    return keys


def run_in_dependency_order(
    spark: SparkSession, job: Callable[[Entity], object], entities: Iterable[Entity]
) -> None:
    """Run ``job`` on entities in parallel, with each child running after its parent if both are included."""
    dependency_groups: dict[str, list[Entity]] = {}
    for entity in sorted(entities, key=lambda entity: entity.parent is not None):
        dependency_groups.setdefault(entity.parent or entity.name, []).append(entity)
    run_in_parallel(
        spark,
        lambda group: [job(entity) for entity in group],
        dependency_groups.values(),
    )


def clean_all(
    spark: SparkSession,
    raw_dir: str,
    typed_dir: str,
    strict: bool = False,
    run_id: str = "",
    names: Collection[str] = tuple(ENTITIES),
    time_formats: Sequence[str] = (),
    upsert: Upsert | None = None,
) -> DataFrame:
    """Clean the named entities and return the input and output row and key counts for each.

    Each table is committed independently. A rerun with the same ``run_id`` skips tables that were already
    committed. A ``strict`` run processes entities sequentially and fails on the first rejection.
    ``time_formats`` are extra Spark datetime patterns to try on timestamps that match no default format.
    ``upsert(table, rows, run_id)`` writes the typed rows, and may read them twice; by default, it rewrites the table.
    """
    dataset = Dataset(spark, raw_dir)
    warehouse = Warehouse(spark, typed_dir)
    entities = [
        entity.with_time_formats(time_formats)
        for name, entity in ENTITIES.items()
        if name in names
    ]
    reports = {}

    def process_entity(entity: Entity) -> None:
        cleaning = _create_stored_cleaning(dataset.raw(entity), entity, warehouse)
        typed = _write_cleaning_results(cleaning, warehouse, strict, run_id, upsert)
        reports[entity.name] = _count_keys(cleaning.all_rows, typed, entity)

    if strict:
        for entity in entities:
            process_entity(entity)
    else:
        run_in_dependency_order(spark, process_entity, entities)
    return union_all(reports[entity.name] for entity in entities)


def _count_keys(cleaned: DataFrame, typed: DataFrame, entity: Entity) -> DataFrame:
    rows_per_key = cleaned.groupBy(col(entity.key).alias("key")).agg(
        count("*").alias("raw_rows")
    )
    counts = union_all([rows_per_key, typed.select(lit(True).alias("is_typed"))]).agg(
        coalesce(F.sum("raw_rows"), lit(0)).alias("raw_rows"),
        coalesce(F.sum(when(col("key").isNull(), col("raw_rows"))), lit(0)).alias(
            "keyless_rows"
        ),
        count("key").alias("raw_keys"),
        count("is_typed").alias("typed_rows"),
    )
    lost_keys = col("raw_keys") - col("typed_rows")
    return counts.select(
        lit(entity.name).alias("entity"), "*", lost_keys.alias("lost_keys")
    )


def _is_fallback_time(timestamp: Column) -> Column:
    return timestamp.isNull() | (timestamp == epoch())


def time_fallbacks(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count ``typed_rows`` and ``fallbacks`` (null or epoch timestamps) for each table with a time column."""

    def count_fallbacks(entity: Entity) -> DataFrame:
        fallbacks = count_if(
            _is_fallback_time(col(entity.time_column).cast("timestamp_ntz"))
        )
        counts = [
            lit(entity.name).alias("entity"),
            count("*").alias("typed_rows"),
            fallbacks.alias("fallbacks"),
        ]
        return tables[entity].select(counts)

    return union_all(count_fallbacks(entity) for entity in tables if entity.time_column)


def backfill_timestamps(
    spark: SparkSession, raw_dir: str, typed_dir: str, time_formats: Sequence[str]
) -> DataFrame:
    """Reprocess the tables that have a time column using additional timestamp formats.

    Return the rows that ``changed`` and those whose timestamp is ``still_missing``. Remaining fallback counts are
    written to the output table ``time_fallbacks``. The backfill is idempotent for the same formats.
    """
    warehouse = Warehouse(spark, typed_dir)
    timestamped_entities = [
        entity for entity in ENTITIES.values() if entity.time_column
    ]
    original_tables = {
        entity.name: warehouse.typed(entity).read() for entity in timestamped_entities
    }
    diffs_by_path: dict[str, DataFrame] = {}

    def upsert(table: KeyedTable, rows: DataFrame, label: str) -> None:
        diffs_by_path[table.path] = table.upsert_differences(rows, label)

    clean_all(
        spark,
        raw_dir,
        typed_dir,
        names=original_tables,
        time_formats=time_formats,
        upsert=upsert,
    )
    warehouse.save(
        "time_fallbacks",
        time_fallbacks(
            {entity: warehouse.typed(entity).read() for entity in timestamped_entities}
        ),
    )

    def build_report(entity: Entity) -> DataFrame:
        def time_col(prefix: str = "") -> Column:
            return col(prefix + entity.time_column).cast("timestamp_ntz")

        diffs = diffs_by_path[warehouse.typed(entity).path]
        entity_name = lit(entity.name)
        missing = (
            original_tables[entity.name]
            .filter(_is_fallback_time(time_col()))
            .join(diffs, entity.key, "left_anti")
        )
        changed = diffs.select(
            entity_name,
            entity.key,
            time_col("row_before."),
            time_col("row_after."),
            lit(True),
        )
        report = changed.union(
            missing.select(entity_name, entity.key, time_col(), time_col(), lit(False))
        )
        return report.toDF("entity", "business_key", "old_time", "new_time", "changed")

    return union_all(map(build_report, timestamped_entities)).withColumn(
        "still_missing", _is_fallback_time(col("new_time"))
    )
