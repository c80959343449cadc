"""String similarity joins implemented as equi-joins to avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from bankloom.operators.columns import compute_once
from bankloom.sources.folders import materialize

# Tolerance on filter bounds, so that floating-point rounding never drops a pair exactly at the threshold.
_EPSILON = 1e-9
# Column names for the 64-bit words of a text's bitmap.
_BITMAP_WORDS = ("low", "high")


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_col: str,
    right_col: str,
    max_distance: int,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the ``on`` columns and whose texts are at most ``max_distance`` edits apart.

    Each right text is split into ``max_distance + 1`` segments. Any text within that distance contains at least
    one segment unchanged, near its original position (Li et al., Pass-Join, 2011), so joining on segments has
    no false negatives. Both inputs should be deduplicated. The result includes a ``distance`` column.
    """
    num_segments = max_distance + 1

    def hash_segment(
        text_col: str, length: Column, index: Column, shift: Column | int
    ) -> Column:
        start = floor(length * index / num_segments)
        end = floor(length * (index + 1) / num_segments)
        return when(
            start + shift >= 0,
            xxhash64(length, index, substr(text_col, start + shift + 1, end - start)),
        )

    shifts = range(-max_distance, max_distance + 1)
    alignments = [
        [length_diff, index, shift]
        for length_diff in shifts
        for index in range(num_segments)
        for shift in shifts
        if abs(shift) <= index and abs(length_diff - shift) <= max_distance - index
    ]
    length_diff, index, shift = (col("_place")[i] for i in range(3))
    probe_df = left_df.withColumn("_place", explode(lit(alignments)))
    probe_df = probe_df.withColumn(
        "_segment",
        hash_segment(left_col, F.length(left_col) - length_diff, index, shift),
    )
    segments = array(
        *[
            hash_segment(right_col, F.length(right_col), lit(i), 0)
            for i in range(num_segments)
        ]
    )
    candidates_df = probe_df.drop("_place").join(
        right_df.withColumn("_segment", explode(segments)), [*on, "_segment"]
    )
    scored_df = candidates_df.drop("_segment").withColumn(
        "distance", levenshtein(left_col, right_col, max_distance)
    )
    return scored_df.filter(col("distance") >= 0).distinct()


def trigrams(text: Column | str) -> Column:
    """Return a text's distinct trigrams (three consecutive code points) as 64-bit hashes."""
    grams = regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."))
    return array_distinct(transform(grams, lambda gram: xxhash64(gram)))


def trigrams_by_frequency(texts_df: DataFrame) -> DataFrame:
    """Return ``id, grams``, with each text's trigrams in a global order of ascending document frequency."""
    grams_df = materialize(
        texts_df.select("id", explode(trigrams("text")).alias("gram"))
    )
    frequency_df = grams_df.join(materialize(grams_df.groupBy("gram").count()), "gram")
    return frequency_df.groupBy("id").agg(
        sort_array(collect_list(struct("count", "gram")))["gram"].alias("grams")
    )


def _bitmap_word(word_index: int) -> Column:
    """Return one 64-bit word of a bitmap in which each trigram in ``grams`` toggles one bit."""

    def toggle_bit(word: Column, gram: Column) -> Column:
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(gram, 64).cast("int")
        )
        return when(
            pmod(shiftright(gram, 6), len(_BITMAP_WORDS)) == word_index,
            word.bitwiseXOR(mask),
        ).otherwise(word)

    return aggregate("grams", lit(0).cast("bigint"), toggle_bit)


def _signatures(
    grams_df: DataFrame, min_overlap_ratio: float, suffix: str
) -> DataFrame:
    """Return a ``signature`` for each pair of trigrams in a text's prefix, whose length depends on ``min_overlap_ratio``.

    Rows also hold the text's ``id``, ``size``, bitmap and ``rest`` (the trigram count after the pair), with ``suffix``
    appended to their names. A sentinel is appended to every text so that a single shared trigram also yields a signature.
    """
    size = F.size("grams")
    prefix_length = (size - ceil(size * min_overlap_ratio - _EPSILON) + 2).cast("int")
    bitmap = {
        word: _bitmap_word(word_index) for word_index, word in enumerate(_BITMAP_WORDS)
    }
    prefixes_df = compute_once(
        grams_df,
        size=size,
        prefix=F.slice(array_append("grams", 0), 1, prefix_length),
        **bitmap,
    )
    exploded_df = prefixes_df.select("*", posexplode("prefix").alias("place", "second"))
    gram_pairs_df = exploded_df.withColumn(
        "first", explode(F.slice("prefix", 1, col("place")))
    )
    suffixed_cols = [
        col(name).alias(f"{name}_{suffix}") for name in ("id", "size", *_BITMAP_WORDS)
    ]
    remaining_count = (col("size") - col("place") - 1).alias(f"rest_{suffix}")
    return gram_pairs_df.select(
        *suffixed_cols, remaining_count, xxhash64("first", "second").alias("signature")
    )


def candidate_pairs(grams_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``id_a, id_b`` for texts from ``trigrams_by_frequency`` that share a signature and may reach ``threshold``.

    The trigram vocabulary is finite, so chance matches grow quadratically with table size. A bitmap filter prunes them in
    the join: each bit that differs between two bitmaps implies a trigram that only one text has (Sandes et al., 2020).
    """
    overlap_factor = threshold / (1 + threshold)
    longer_df = _signatures(grams_df, threshold, "a")
    shorter_df = _signatures(grams_df, 2 * overlap_factor, "b")
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a > size_b) | ((size_a == size_b) & (col("id_a") < col("id_b")))
    hamming_distance = sum(
        bit_count(col(f"{word}_a").bitwiseXOR(col(f"{word}_b")))
        for word in _BITMAP_WORDS
    )
    max_overlap = least(
        (size_a + size_b - hamming_distance) / 2, 2 + least("rest_a", "rest_b"), size_b
    )
    matches_df = longer_df.join(shorter_df, "signature").filter(
        (max_overlap >= overlap_factor * (size_a + size_b) - _EPSILON) & is_ordered
    )
    return matches_df.select(
        least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")
    )


def find_similar_texts(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``id_a < id_b`` of distinct ``id, text`` rows with trigram Jaccard ``similarity >= threshold``.

    Similar texts must share two of their rarest trigrams, so only those pairs are compared (a prefix filter
    with length and position filters; Xiao et al., 2008). Substrings common to many texts, such as an address,
    stay out of the join. There are no false negatives, regardless of the data distribution.
    """
    grams_df = materialize(trigrams_by_frequency(texts_df))
    candidates_df = candidate_pairs(grams_df, threshold).distinct()
    pairs_df = candidates_df.join(grams_df.toDF("id_a", "grams_a"), "id_a").join(
        grams_df.toDF("id_b", "grams_b"), "id_b"
    )
    overlap = F.size(array_intersect("grams_a", "grams_b"))
    scored_df = compute_once(
        pairs_df, similarity=overlap / (F.size("grams_a") + F.size("grams_b") - overlap)
    )
    return scored_df.filter(col("similarity") >= threshold).select(
        "id_a", "id_b", "similarity"
    )
