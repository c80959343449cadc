"""Pre-load audits and type inference for delivered files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)

from bankloom.entities import FILE_COLUMNS
from bankloom.functions.numbers import is_number, strict_integer
from bankloom.functions.text import trimmed
from bankloom.operators.columns import literal_map
from bankloom.sources.delimited import (
    DELIVERY_KEY,
    file_stem,
    read_headers,
    read_records,
)

_INTEGER, _FRACTION, _BOOLEAN, _TEXT = 1, 2, 4, 8


def audit_deliveries(lines: DataFrame) -> DataFrame:
    """Report each delivery's malformed line counts and header drift from its entity's expected columns."""
    headers = read_headers(lines)
    count_aggs = {
        "records": count("*"),
        "malformed_records": count("problem"),
        "short_records": count_if(size("fields") < size("header")),
    }
    counts = (
        read_records(lines, headers)
        .groupBy(*DELIVERY_KEY)
        .agg(*[agg.alias(name) for name, agg in count_aggs.items()])
    )
    entity = regexp_replace(file_stem("source_file"), r"_raw\z", "")
    expected_columns = literal_map(FILE_COLUMNS)[entity]
    actual_columns = coalesce(transform("header", trimmed), array())
    return headers.join(counts, list(DELIVERY_KEY), "left").select(
        "source_file",
        "delivered_at",
        when(expected_columns.isNotNull(), entity).alias("entity"),
        *[coalesce(name, lit(0)).alias(name) for name in count_aggs],
        "bad_byte_lines",
        array_sort(array_except(expected_columns, actual_columns)).alias(
            "missing_columns"
        ),
        array_sort(array_except(actual_columns, expected_columns)).alias(
            "unknown_columns"
        ),
    )


def _infer_value_type(value: Column) -> Column:
    return (
        when(
            is_number(value),
            when(strict_integer(value, digits=19).isNotNull(), _INTEGER).otherwise(
                _FRACTION
            ),
        )
        .when(lower(trimmed(value)).isin("true", "false"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per delivery. Malformed records are ignored."""
    headers = read_headers(lines)
    records = read_records(lines, headers).filter(col("problem").isNull())
    values = records.select(
        *DELIVERY_KEY, posexplode("fields").alias("position", "value")
    ).dropna(subset="value")
    column_stats = values.groupBy(*DELIVERY_KEY, "position").agg(
        count("*").alias("filled"),
        bit_or(_infer_value_type(col("value"))).alias("kinds"),
    )
    type_mask = col("kinds")
    inferred_type = (
        when(type_mask.isNull(), "empty")
        .when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_FRACTION, _FRACTION | _INTEGER), "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )
    columns = headers.select(
        *DELIVERY_KEY, posexplode("header").alias("position", "column_name")
    )
    return columns.join(column_stats, [*DELIVERY_KEY, "position"], "left").select(
        "source_file",
        "delivered_at",
        (col("position") + 1).alias("column_no"),
        "column_name",
        coalesce("filled", lit(0)).alias("filled"),
        inferred_type.alias("inferred_type"),
    )
