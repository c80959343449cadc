"""Exact duplicates, found by a 128-bit content hash and confirmed byte for byte, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)

from bankloom.llm.corpus import document_texts
from bankloom.sources.folders import materialize

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """Delete ASCII white space. Plain replacements work on the bytes, which a regex would have to decode."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    prefer_longest: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Documents are equal if their texts are identical after ``normalize``. Of equal documents the smallest id
    stays; with ``prefer_longest``, the smallest id among those with the most code points in the original
    text. Null and empty texts are equal. Odd rows are read as the package describes.

    Documents are grouped by the first ``hash_bytes`` of the SHA-256 of the normalised text. Only those that
    share a hash are then compared by their bytes, so a collision never merges different texts. Groups are
    reduced by partial aggregation and joined back from stored tables, so a huge group is split over tasks.
    """
    texts = document_texts(docs)
    content = normalize(col("text"))
    digests = materialize(
        texts.select("doc_id", unhex(sha2(content, 256)).alias("sha256"))
    )
    digests = digests.withColumn("hash", substring("sha256", 1, hash_bytes))
    shared = materialize(
        digests.groupBy("hash").count().filter("count > 1").select("hash")
    )

    # A hash join spares sorting the texts; each task holds just the ids and digests of its own share.
    suspects = texts.join(
        digests.join(shared, "hash", "left_semi").hint("shuffle_hash"), "doc_id"
    )
    shortness = -length("text") if prefer_longest else lit(0)
    suspects = materialize(
        suspects.select(
            "doc_id",
            "hash",
            "sha256",
            content.alias("content"),
            shortness.alias("shortness"),
        )
    )
    groups = suspects.groupBy("hash", "content").agg(
        F.min(struct("shortness", "doc_id"))["doc_id"].alias("keep_id"),
        count("*").alias("group_size"),
    )
    copies = suspects.join(materialize(groups), ["hash", "content"]).select(
        "doc_id", "keep_id", "group_size", "sha256"
    )
    singles = digests.join(shared, "hash", "left_anti").select(
        "doc_id", "doc_id", lit(1).cast("long"), "sha256"
    )
    return copies.union(singles).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )
