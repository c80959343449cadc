"""Initialize, replay and validate a CDC change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from bankloom.entities import SOURCE_SCHEMAS
from bankloom.functions.json_values import (
    differing_fields,
    raw_json_field,
    is_json_object,
    object_fields,
    objects_differ,
    parse_object,
)
from bankloom.operators import changes
from bankloom.operators.changes import DELETE, INSERT, OPS, UPDATE
from bankloom.operators.columns import compute_once
from bankloom.operators.ordered import lag_value, with_window_columns
from bankloom.session import run_in_parallel
from bankloom.sources.feed import CAPTURED_TABLES, SOURCE_SCHEMA
from bankloom.sources.folders import materialize
from bankloom.sources.tables import Table
from bankloom.sources.warehouse import Warehouse

ROW_KEY_COLUMNS = ("row_key", "table_name")


def write_snapshot(
    df: DataFrame,
    key_cols: Sequence[str],
    table_name: str,
    ts_ms: int,
    log_table: Table,
) -> None:
    """Initialize ``log_table`` with one snapshot event per row, unless it already has a snapshot."""
    source = changes.change_source(SOURCE_SCHEMA, table_name, ts_ms)
    log_table.append_once(changes.snapshot_events(df, key_cols, source), "snapshot")


def write_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    table_name: str,
    ts_ms: int,
    log_table: Table,
) -> None:
    """Append the changes between two versions of a table to ``log_table``. Idempotent per ``ts_ms``."""
    if not log_table.has_label("snapshot"):
        raise ValueError(
            f"{log_table.path} needs a snapshot before it can take changes"
        )
    source = changes.change_source(SOURCE_SCHEMA, table_name, ts_ms)
    log_table.append_once(
        changes.capture_changes(old_df, new_df, key_cols, source), f"changes-{ts_ms}"
    )


def _filter_captured_events(
    events_df: DataFrame, tables: Sequence[str] = CAPTURED_TABLES
) -> DataFrame:
    captured_df = changes.filter_captured_tables(
        events_df, SOURCE_SCHEMA, tables
    ).filter(col("op").isin(*OPS))
    return captured_df.withColumns(
        {"table_name": col("source.table_name"), "source_ts_ms": col("source.ts_ms")}
    )


def replay_events(
    events_df: DataFrame, tables: Sequence[str] = CAPTURED_TABLES
) -> DataFrame:
    """Return the current ``row_image`` of each key whose latest event is not a delete. Malformed events are ignored."""
    keyed_df = _filter_captured_events(events_df, tables).dropna(subset="row_key")
    is_delete = col("op") == DELETE
    valid_df = keyed_df.filter(is_delete | is_json_object("row_after"))
    versions_df = valid_df.select(
        *ROW_KEY_COLUMNS,
        "change_id",
        when(~is_delete, col("row_after")).alias("row_image"),
    ).distinct()
    latest_df = versions_df.groupBy(*ROW_KEY_COLUMNS).agg(
        max_by("row_image", "change_id").alias("row_image"),
        F.max("change_id").alias("change_id"),
        count("*").alias("event_count"),
    )
    return latest_df.dropna(subset="row_image").select(
        "table_name", "row_key", "row_image", "change_id", "event_count"
    )


def rebuild_tables(events_df: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite ``current_<entity>`` for each captured table with the ``replay_events`` output plus typed columns."""
    current_df = materialize(replay_events(events_df), partition_by=["table_name"])

    def rebuild_table(table_name: str) -> DataFrame:
        parsed_df = current_df.filter(col("table_name") == table_name).withColumn(
            "image", parse_object("row_image")
        )
        typed_df = parsed_df.withColumns(
            changes.image_columns("image", SOURCE_SCHEMAS[table_name.lower()])
        ).drop("image")
        return warehouse.save(f"current_{table_name.lower()}", typed_df)

    return dict(
        zip(
            CAPTURED_TABLES,
            run_in_parallel(warehouse.spark, rebuild_table, CAPTURED_TABLES),
        )
    )


def extract_field_changes(events_df: DataFrame) -> DataFrame:
    """Return one row per field changed by an update, with its raw old and new values."""
    metadata_cols = ["table_name", "row_key", "source_ts_ms"]
    updates_df = _filter_captured_events(events_df).filter(col("op") == UPDATE)
    field_name = col("field_name")
    parsed_df = compute_once(
        updates_df, old=object_fields("row_before"), new=object_fields("row_after")
    )
    changed_df = parsed_df.withColumn(
        "field_name", explode(differing_fields("old", "new"))
    )
    old_value = raw_json_field("row_before", field_name)
    new_value = raw_json_field("row_after", field_name)
    return changed_df.select(
        "change_id",
        field_name,
        *metadata_cols,
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    ).distinct()


def find_chain_breaks(events_df: DataFrame) -> DataFrame:
    """Return the events that are inconsistent with the previous event for their key, indicating a lost event."""
    keyed_df = (
        _filter_captured_events(events_df)
        .dropna(subset="row_key")
        .select("change_id", *ROW_KEY_COLUMNS, "op", "row_before", "row_after")
    )
    previous_event = lag_value(struct("change_id", "op", "row_after"))
    lagged_df = with_window_columns(
        materialize(keyed_df.distinct()),
        ROW_KEY_COLUMNS,
        ["change_id"],
        earlier=previous_event,
    )
    row_exists = coalesce(col("earlier.op") != DELETE, lit(False))
    requires_row = col("op").isin(UPDATE, DELETE)
    violation = (
        when((col("op") == INSERT) & row_exists, "insert_over_live")
        .when(requires_row & ~row_exists, "change_without_row")
        .when(
            requires_row & objects_differ("row_before", "earlier.row_after"),
            "image_mismatch",
        )
    )
    violations_df = compute_once(lagged_df, problem=violation).dropna(subset="problem")
    return violations_df.selectExpr(
        "change_id",
        "table_name",
        "row_key",
        "problem",
        "earlier.change_id AS previous_change_id",
    )
