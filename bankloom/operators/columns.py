"""Column and schema helpers that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType

from bankloom.functions.text import WHITE_SPACE, null_if_empty, trimmed


class SchemaError(ValueError):
    """Raised when a table is missing columns that a job requires."""


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` if any column in ``names`` is missing."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
    return df


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse the values instead of recomputing them.

    Catalyst inlines an expression into every filter that references it, but not across a generator.
    """
    computed = df.withColumns(columns)
    other_columns = [named(name) for name in computed.columns if name not in columns]
    return computed.select(*other_columns, inline(array(struct(*columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_map(entries: Mapping[str, object]) -> Column:
    """Build a map literal for lookups that do not need a join."""
    return create_map(*[lit(item) for entry in entries.items() for item in entry])


def literal_values(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Build a single-column DataFrame of literals, such as the names a report must list even if they have no data."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values)).cast("array<string>")).alias(name)
    )


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    return df.toDF(*[name.strip(WHITE_SPACE) for name in df.columns])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null."""
    return df.filter(col(key).isNotNull())


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Convert empty strings and NaN to null so that missing values have a single representation."""
    columns = []
    for field in df.schema:
        column = named(field.name)
        if isinstance(field.dataType, StringType):
            column = null_if_empty(column)
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            column = when(~isnan(column), column)
        columns.append(column.alias(field.name))
    return df.select(columns)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, trimming strings before parsing. Failed casts become null."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }

    def cast_column(name: str, dtype: DataType) -> Column:
        needs_parsing = name in string_columns and not isinstance(dtype, StringType)
        return (
            (trimmed(named(name)) if needs_parsing else named(name))
            .try_cast(dtype)
            .alias(name)
        )

    return df.select([cast_column(field.name, field.dataType) for field in schema])
