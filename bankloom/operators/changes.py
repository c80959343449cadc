"""Change data capture (CDC) events and the transforms that flatten them into messages.

An event has an ``op`` (``r`` snapshot, ``c`` insert, ``u`` update, ``d`` delete), a ``source`` with
``schema_name``, ``table_name`` and ``ts_ms``, and two row images, ``row_before`` and ``row_after``.
Events created here have struct images. Events read from a database log have JSON images and a JSON
``row_key``; ``with_json_images`` converts the former to the latter. The transforms from
``filter_captured_tables`` onward are stateless, so they work in both batch and streaming queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from bankloom.functions.json_values import is_json_object, json_field, parse_object
from bankloom.operators.columns import compute_once
from bankloom.operators.merge import join_versions

SNAPSHOT, INSERT, UPDATE, DELETE = OPS = ("r", "c", "u", "d")
METADATA_COLUMNS = ("__op", "__table", "__source_ts_ms", "__deleted")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def change_op(before: Column, after: Column) -> Column:
    """Derive the op code from the before and after images, or return null if they are equal."""
    op = when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    return when(~before.eqNullSafe(after), op)


def change_source(schema: str, table: str, ts_ms: int) -> Column:
    """Build the ``source`` struct from a schema name, a table name and a timestamp in epoch milliseconds."""
    fields = {
        "schema_name": lit(schema),
        "table_name": lit(table),
        "ts_ms": lit(ts_ms).cast("bigint"),
    }
    return struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "source"
    )


def snapshot_events(df: DataFrame, key: Sequence[str], source: Column) -> DataFrame:
    """Return one snapshot event per row."""
    null_row = lit(None).cast(df.schema.simpleString())
    image = struct(*df.columns)
    return df.select(
        *key,
        lit(SNAPSHOT).alias("op"),
        source,
        null_row.alias("row_before"),
        image.alias("row_after"),
    )


def capture_changes(
    old: DataFrame, new: DataFrame, key: Sequence[str], source: Column
) -> DataFrame:
    """Return the net inserts, updates and deletes between two versions of a table."""
    op = change_op(col("row_before"), col("row_after"))
    events = join_versions(old, new, key).select(
        *key, op.alias("op"), source, "row_before", "row_after"
    )
    return events.filter(col("op").isNotNull())


def with_json_images(events: DataFrame, key: Sequence[str]) -> DataFrame:
    """Serialize the key and the struct images to JSON with upper-case field names, matching the database log format."""

    def as_json(names: Sequence[str], prefix: str = "") -> Column:
        return to_json(
            struct(*[col(prefix + name).alias(name.upper()) for name in names]),
            _JSON_OPTIONS,
        )

    images = {
        image: when(
            col(image).isNotNull(),
            as_json(events.schema[image].dataType.names, f"{image}."),
        )
        for image in ("row_before", "row_after")
    }
    return events.withColumns({"row_key": as_json(key), **images}).drop(*key)


def filter_captured_tables(
    events: DataFrame, schema: str, tables: Sequence[str]
) -> DataFrame:
    """Keep only the events for the given tables in ``schema``."""
    return events.filter(
        (col("source.schema_name") == schema) & col("source.table_name").isin(*tables)
    )


def route_topics(events: DataFrame, prefix: str) -> DataFrame:
    """Add a ``topic`` column of the form ``<prefix>.<schema>.<table>``."""
    return events.withColumn(
        "topic", concat_ws(".", lit(prefix), "source.schema_name", "source.table_name")
    )


def rewrite_deletes(events: DataFrame) -> DataFrame:
    """Add the ``row`` to publish (the before image for deletes) and a ``__deleted`` flag. Tombstones are dropped."""
    is_delete = col("op") == DELETE
    row = when(is_delete, col("row_before")).otherwise(col("row_after"))
    return events.filter(col("op").isin(*OPS)).withColumns(
        {"row": row, "__deleted": is_delete.cast("string")}
    )


def add_change_metadata(events: DataFrame) -> DataFrame:
    """Add ``__op``, ``__table`` and ``__source_ts_ms``, which are retained when the envelope is unwrapped."""
    return events.withColumns(
        {
            "__op": col("op"),
            "__table": col("source.table_name"),
            "__source_ts_ms": col("source.ts_ms"),
        }
    )


def image_columns(image: str, schema: StructType) -> dict[str, Column]:
    """Extract the columns of ``schema`` from the upper-case fields of a parsed image, without cleaning them."""
    return {
        field.name: json_field(image, field.name.upper(), field.dataType)
        for field in schema
    }


def unwrap_changes(events: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON ``row`` of a single table into the typed columns of ``schema`` and drop the envelope."""
    parsed = compute_once(events, image=parse_object("row")).filter(
        col("image").isNotNull()
    )
    flattened = parsed.withColumns(image_columns("image", schema))
    return flattened.drop(
        "op", "source", "row_key", "row_before", "row_after", "row", "image"
    )


def flattened_json_value() -> Column:
    """Build a single JSON object from the fields of ``row``, copied verbatim, and the metadata columns.

    The result is null if ``row`` is not a JSON object.
    """
    fields = regexp_extract("row", r"(?s)\A\s*+\{\s*+(.*)\}\s*+\z", 1)
    metadata = substr(to_json(struct(*METADATA_COLUMNS), _JSON_OPTIONS), lit(2))
    merged_json = concat(lit("{"), concat_ws(",", nullif(fields, lit("")), metadata))
    return when(is_json_object("row"), merged_json)


def partition_number(num_partitions: int) -> Column:
    """Return an event's partition number by hashing its ``row_key``."""
    return pmod(F.hash("row_key"), num_partitions)


def to_messages(events: DataFrame, prefix: str, num_partitions: int) -> DataFrame:
    """Add ``topic``, ``partition_no``, ``msg_key`` and ``msg_value``. A key always maps to the same partition."""
    flattened = add_change_metadata(rewrite_deletes(route_topics(events, prefix)))
    keyed = flattened.withColumns(
        {"partition_no": partition_number(num_partitions), "msg_key": col("row_key")}
    )
    return compute_once(keyed, msg_value=flattened_json_value())
