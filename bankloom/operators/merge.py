"""Upserts between DataFrames that have one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from bankloom.operators.key_filter import KeyFilter


def merge_upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``. Matched rows are fully overwritten, even with nulls; no rows are deleted."""
    return (
        target.join(source.select(*key), list(key), "left_anti")
        .unionByName(source)
        .select(target.columns)
    )


def join_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join on ``key``, returning the rows as ``row_before`` and ``row_after`` structs, null if absent."""
    before = old.select(*key, struct(*old.columns).alias("row_before"))
    after = new.select(*key, struct(*old.columns).alias("row_after"))
    return before.join(after, list(key), "full")


def find_changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``join_versions`` whose before and after images differ.

    The inputs must have the same column types and should be cheap to scan twice. For most unchanged rows, only a
    checksum is shuffled.
    """
    changed_keys = KeyFilter.of_differences(old, new, key)
    joined = join_versions(changed_keys.split(old)[0], changed_keys.split(new)[0], key)
    return joined.filter(~col("row_before").eqNullSafe(col("row_after")))


def merge_with_actions(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the result of ``merge_upsert`` with an ``action`` column: inserted, updated, unchanged or untouched."""
    before = col("row_before")
    after = col("row_after")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "untouched")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    merged = join_versions(target, source, key).select(
        coalesce(after, before).alias("row"), action.alias("action")
    )
    return merged.select("row.*", "action")
