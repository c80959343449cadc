"""An append-only Parquet log of streamed rows, partitioned by day so each batch reads only the days it needs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_date
from pyspark.sql.types import StringType, StructField, StructType

from bankloom.functions.text import as_column
from bankloom.sources.folders import Folder


def to_epoch_day(time: Column | str) -> Column:
    """Convert a timestamp to the number of days since the Unix epoch."""
    return unix_date(as_column(time).cast("date"))


def collect_distinct_days(df: DataFrame, day_col: Column) -> set[int]:
    """Collect the distinct epoch days in ``df`` to the driver. The result size is bounded by the date range."""
    return {epoch_day for (epoch_day,) in df.select(day_col).distinct().collect()}


class DayPartitionedLog:
    """An at-least-once log. A retried batch appends its rows again, so readers must tolerate duplicates."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._time = time

    def append(self, df: DataFrame, batch_label: str) -> None:
        with_day_df = df.select(
            *self._schema.names, to_epoch_day(self._time).alias("day")
        )
        # The partitioned write needs this sort anyway. Add the label afterwards so it is not buffered for every row.
        sorted_df = with_day_df.hint("rebalance", "day").sortWithinPartitions("day")
        sorted_df.withColumn("batch", lit(batch_label)).write.mode(
            "append"
        ).partitionBy("day").parquet(self._path)

    def days(self) -> set[int]:
        names = Folder(self._spark, self._path).names()
        return {
            int(name.removeprefix("day=")) for name in names if name.startswith("day=")
        }

    def read(self, days: Iterable[int]) -> DataFrame:
        """Read the rows for ``days``, each with its ``batch`` label. Files in other partitions are not listed."""
        partition_paths = [
            f"{self._path}/day={day}" for day in self.days().intersection(days)
        ]
        schema = StructType([*self._schema, StructField("batch", StringType())])
        return self._spark.read.schema(schema).parquet(*partition_paths)
