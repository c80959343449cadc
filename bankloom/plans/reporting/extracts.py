"""Extracts for downstream consumers: sorted file exports and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, sha2, substring

from bankloom.functions.times import month_start
from bankloom.operators.ordered import row_number, with_window_columns
from bankloom.plans.bank import channel_code
from bankloom.sources.folders import materialize
from bankloom.sources.tables import Table


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by a string key in code point order, so that ``C-100`` precedes ``C-99``."""
    return df.orderBy(key)


def export_sorted(df: DataFrame, key: str, target: Table) -> DataFrame:
    """Overwrite ``target`` with rows globally sorted in file name order; return them with a 1-based ``position``."""
    target.replace(sort_by_key(df, key))
    exported = df.sparkSession.read.schema(df.schema).parquet(*target.folders())
    indexed = exported.select("*", "_metadata.file_name", "_metadata.row_index")
    # The unpartitioned window is cheap because it only processes one row per file.
    rows_before = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    offsets = materialize(
        indexed.groupBy("file_name")
        .count()
        .select("file_name", rows_before.alias("rows_before"))
    )
    position = col("rows_before") + col("row_index") + 1
    return indexed.join(offsets, "file_name").select(
        *df.columns, position.alias("position")
    )


def stratified_sample(transactions: DataFrame, one_in: int = 100) -> DataFrame:
    """Sample one in ``one_in`` transactions per channel and month, taking the lowest SHA-256 hashes of ``txn_id``.

    The sample is deterministic. A histogram of the first hash byte identifies which buckets each stratum
    needs, so that only slightly more rows than the sample size are sorted.
    """
    stratum_cols = ["channel", "txn_month"]
    df = transactions.select(
        "txn_id",
        channel_code().alias("channel"),
        month_start("ts").alias("txn_month"),
        "amount",
    )
    df = df.withColumn("digest", sha2("txn_id", 256)).withColumn(
        "first_byte", substring("digest", 1, 2)
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    sample_size = ceil(col("stratum_rows") / one_in)
    candidate_buckets = (
        df.groupBy(*stratum_cols, "first_byte")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "rows_before",
            F.sum("count").over(stratum_window.orderBy("first_byte")) - col("count"),
        )
        .filter(col("rows_before") < sample_size)
    )
    candidates = materialize(
        df.join(materialize(candidate_buckets), [*stratum_cols, "first_byte"])
    )
    sampled = with_window_columns(
        candidates, stratum_cols, ["digest"], place=row_number()
    ).filter(col("place") <= sample_size)
    return sampled.select("txn_id", *stratum_cols, "amount", "stratum_rows")
