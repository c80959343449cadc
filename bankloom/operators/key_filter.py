"""Bloom-style key filter that lets rows unaffected by a join or aggregation bypass the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    broadcast,
    col,
    expr,
    getbit,
    pmod,
    shiftright,
    xxhash64,
)

from bankloom.operators.columns import named
from bankloom.sources.folders import materialize

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
MAX_WORDS = 1 << 20


def _word(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 6), MAX_WORDS)


class KeyFilter:
    """A bitmap of key ``hashes``. It has no false negatives, and its false positive rate grows as it fills up."""

    def __init__(self, hashes: DataFrame, key: Sequence[str], *extra_aggs: Column):
        self._key = key
        bits = bit_or(expr("shiftleft(1L, pmod(hash, 64))")).alias("_bits")
        self._words = materialize(
            hashes.groupBy(_word(col("hash")).alias("_word")).agg(bits, *extra_aggs)
        )

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> KeyFilter:
        """Build a filter of all keys in ``rows``."""
        return cls(rows.select(F.hash(*key).alias("hash")), key)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> KeyFilter:
        """Build a filter of the duplicate keys in ``rows``."""
        duplicates = (
            rows.groupBy(F.hash(*key).alias("hash")).count().filter(col("count") > 1)
        )
        return cls(duplicates, key, F.max("count").alias("_rows"))

    @classmethod
    def of_differences(
        cls, old: DataFrame, new: DataFrame, key: Sequence[str]
    ) -> KeyFilter:
        """Build a filter of the keys that were added, removed or changed, comparing rows by a 64-bit checksum.

        Each DataFrame must have at most one row per key.
        """
        columns = [named(name) for name in old.columns]
        # Hash functions skip nulls, so include a null flag for each column.
        checksum = xxhash64(*columns, *[column.isNull() for column in columns])
        checksums = old.unionByName(new).select(
            F.hash(*key).alias("hash"), checksum.alias("checksum")
        )
        xor_sums = (
            checksums.repartition("hash")
            .groupBy("hash")
            .agg(bit_xor("checksum").alias("rest"))
        )
        return cls(xor_sums.filter(col("rest") != 0), key)

    def max_key_rows(self) -> int:
        """Return an upper bound on the number of rows per key. Only valid for filters built with ``of_repeats``."""
        return self._words.agg(F.max("_rows")).collect()[0][0] or 1

    def split(
        self, rows: DataFrame, also: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key may be in the filter and those whose key is definitely not.

        Rows with the same key stay together, except that rows where ``also`` is true always go to the first DataFrame.
        """
        key_hash = F.hash(*self._key)
        joined = rows.join(
            broadcast(self._words.select("_word", "_bits")),
            _word(key_hash) == col("_word"),
            "left",
        )
        is_match = getbit("_bits", pmod(key_hash, 64)).eqNullSafe(1)
        if also is not None:
            is_match = is_match | also.eqNullSafe(True)
        return joined.filter(is_match).drop("_word", "_bits"), joined.filter(
            ~is_match
        ).drop("_word", "_bits")
