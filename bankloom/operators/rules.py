"""Checks for relational constraints that Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, length, lit, when
from pyspark.sql.types import DataType, NumericType, StringType

from bankloom.functions.numbers import is_number

MISSING = "missing"
TOO_LONG = "too_long"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class ColumnRule:
    """Validation constraints for a typed column.

    ``width`` is the maximum length in code points. A number that does not fit ``dtype`` is always a
    violation. Non-numeric text in a numeric column is also a violation, unless ``junk_is_null`` is set.
    """

    name: str
    dtype: DataType = StringType()
    required: bool = False
    width: int | None = None
    junk_is_null: bool = False

    @property
    def has_rules(self) -> bool:
        return (
            self.required
            or self.width is not None
            or isinstance(self.dtype, NumericType)
        )

    def broken_by(self, value: Column, raw_value: Column) -> Column:
        """Return the name of the first constraint violated by ``value``, parsed from ``raw_value``, or null if valid."""
        checks = [lit(None).cast("string")]
        if isinstance(self.dtype, NumericType):
            is_provided = (
                is_number(raw_value) if self.junk_is_null else raw_value.isNotNull()
            )
            checks.append(when(value.isNull() & is_provided, BAD_NUMBER))
        if self.required:
            checks.append(when(value.isNull(), MISSING))
        if self.width is not None:
            checks.append(when(length(value) > self.width, TOO_LONG))
        return coalesce(*checks)


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the orphaned child rows, whose non-null ``join_key`` matches no parent row."""
    return (
        child_df.filter(col(join_key).isNotNull())
        .join(parent_df.select(join_key), join_key, "left_anti")
        .select(child_df.columns)
    )
