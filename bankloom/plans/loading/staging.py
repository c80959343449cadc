"""Full refresh of the string-typed staging tables from the latest exports, and change detection between exports.

In an archive, a *refresh* is the set of an entity's deliveries that share the same ``delivered_at``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_sort,
    col,
    concat,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from bankloom.entities import FILE_COLUMNS, Entity
from bankloom.functions.text import normalize_code, trimmed
from bankloom.operators.changes import change_op
from bankloom.operators.columns import drop_null_keys, named
from bankloom.plans.loading.landing import (
    quarantine_lines,
    read_checked_records,
    row_counts,
)
from bankloom.session import run_in_parallel
from bankloom.sources.delimited import (
    collect_column_names,
    get_field_by_name,
    has_duplicate_names,
    build_field_columns,
    read_headers,
    read_manifest,
    read_records,
)
from bankloom.sources.folders import materialize
from bankloom.sources.warehouse import Warehouse

# Maps each entity to the file stem of its full export.
EXPORT_STEMS = {name: name for name in FILE_COLUMNS}


def validate_export_headers(lines: DataFrame) -> DataFrame:
    """Return each delivery's trimmed header, setting ``problem`` if it is missing or has empty or duplicate names."""
    header_error = (
        when(col("header").isNull(), "no_header")
        .when(array_contains("header", ""), "unnamed_column")
        .when(has_duplicate_names("header"), "repeated_column")
    )
    return (
        read_headers(lines)
        .withColumn("header", transform("header", trimmed))
        .withColumn("problem", header_error)
    )


def get_latest_refresh(headers: DataFrame) -> DataFrame:
    """Return each entity's valid deliveries with the latest ``delivered_at``."""
    valid_headers = headers.filter(col("problem").isNull())
    latest = valid_headers.groupBy("entity").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    return valid_headers.join(latest, ["entity", "delivered_at"], "left_semi")


def refresh_all(
    spark: SparkSession,
    manifest: Mapping[str, str],
    out: str,
    archive: DataFrame | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite the manifest's staging tables in the warehouse at ``out`` and return their row counts.

    Each table gets the columns and records of all files matching its path or, if ``archive`` is given, of its
    latest refresh. Tables are committed independently. An entity with no valid delivery keeps its existing table.
    Rejected lines are written to the ``staging`` quarantine table.
    """
    warehouse = Warehouse(spark, out)
    lines = read_manifest(spark, manifest, archive, multi_line)
    headers = validate_export_headers(lines)
    current_headers = (
        headers.filter(col("problem").isNull())
        if archive is None
        else materialize(get_latest_refresh(headers))
    )
    records = read_checked_records(lines, current_headers)
    quarantine_lines(headers, records, warehouse.quarantine("staging"))
    columns_by_entity = collect_column_names(current_headers)

    def refresh_table(entity: str) -> None:
        table = warehouse.staging(entity)
        if entity in columns_by_entity:
            valid_records = records.filter(
                (col("entity") == entity) & col("problem").isNull()
            )
            table.replace(
                valid_records.select(build_field_columns(columns_by_entity[entity]))
            )
        else:
            table.ensure(
                records.select(build_field_columns(FILE_COLUMNS.get(entity, []))).schema
            )

    run_in_parallel(spark, refresh_table, manifest)
    return row_counts(spark, {entity: warehouse.staging(entity) for entity in manifest})


def to_key_value_strings(staging_df: DataFrame) -> DataFrame:
    """Convert each row to sorted ``name=value`` strings, so that tables with different schemas can be unioned."""
    pairs = [
        concat(lit(f"{field.metadata['header']}="), named(field.name))
        for field in staging_df.schema
    ]
    return staging_df.select(
        array_sort(array_compact(array(*pairs))).cast("array<string>").alias("fields")
    )


def compare_exports(lines: DataFrame, entity: Entity) -> DataFrame:
    """Return the keys that differ between an entity's two latest refreshes, with ``op`` and the old and new values.

    Values are compared as raw strings. If a key is duplicated within a refresh, its last record is used.
    """
    headers = validate_export_headers(lines)
    latest = get_latest_refresh(headers)
    previous = get_latest_refresh(headers.join(latest, "delivered_at", "left_anti"))
    refreshes = materialize(
        latest.withColumn("is_new", lit(True)).unionByName(
            previous.withColumn("is_new", lit(False))
        )
    )
    records = read_records(lines, refreshes.drop("problem")).filter(
        col("problem").isNull()
    )
    records = drop_null_keys(
        records.withColumn(entity.key, normalize_code(get_field_by_name(entity.key))),
        entity.key,
    )
    values = array(
        *[get_field_by_name(name) for name in entity.raw_columns if name != entity.key]
    )
    position = struct("source_file", "line_no")
    values_by_key = records.groupBy(entity.key).agg(
        max_by(values, when(~col("is_new"), position)).alias("old_values"),
        max_by(values, when(col("is_new"), position)).alias("new_values"),
    )
    op = change_op(col("old_values"), col("new_values"))
    return values_by_key.select(
        entity.key, op.alias("op"), "old_values", "new_values"
    ).filter(col("op").isNotNull())
