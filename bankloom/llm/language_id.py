"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
)

from bankloom.llm.arrays import (
    LOW_32_BITS_MASK,
    ODD_MULTIPLIER,
    SPACE,
    ranges,
    find_runs,
    slices_by_size,
)
from bankloom.llm.corpus import (
    document_texts,
    map_texts,
    deduplicate_by_id,
    prepare_workers,
    sample_per_label,
)
from bankloom.operators.ordered import key_total, running_sum, with_window_columns
from bankloom.sources.folders import materialize

UNDETERMINED = "und"
# Profiles are broadcast to every task, so reject label columns with implausibly high cardinality.
MAX_LANGUAGES = 10_000

_SLICE_CHARACTERS = 1 << 16


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables indexed by code point.

    The first maps everything except letters and marks to a space. The second flags letters.
    """
    categories = "".join(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    categories = np.frombuffer(categories.encode(), "S1")
    is_word_char = (categories == b"L") | (categories == b"M")
    return (
        np.where(
            is_word_char, np.arange(len(categories), dtype=np.uint32), np.uint32(SPACE)
        ),
        categories == b"L",
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased, space-padded texts, and the row index of each."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint16), [len(text) for text in padded]
    )
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), rows


def _count_ngrams(
    code_points: np.ndarray, rows: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``row, gram, count`` for the n-grams of each space-padded word. N-grams are stored as 32-bit hashes."""
    partial_counts = []
    for start in range(0, len(code_points), _SLICE_CHARACTERS):
        chars = _build_char_tables()[0][
            code_points[start : start + _SLICE_CHARACTERS + max_n - 1]
        ].astype(np.uint64)
        row_prefixes = rows[start : start + _SLICE_CHARACTERS].astype(np.uint64) << 32
        is_word_char = chars != SPACE
        hashes = chars * ODD_MULTIPLIER
        is_valid = is_word_char
        keys = []
        for n in range(1, max_n + 1):
            size = min(len(row_prefixes), len(hashes))
            keys.append((row_prefixes[:size] | (hashes[:size] >> 32))[is_valid[:size]])
            hashes = ((hashes ^ (hashes >> 29))[:-1] + chars[n:]) * ODD_MULTIPLIER
            is_valid = (
                is_word_char[:-1] | is_word_char[1:]
                if n == 1
                else is_valid[:-1] & is_word_char[n - 1 : -1]
            )
        partial_counts.append(np.unique(np.concatenate(keys), return_counts=True))
        if len(partial_counts) > 1 and (
            len(partial_counts) > 32 or start + _SLICE_CHARACTERS >= len(code_points)
        ):
            keys, counts = map(np.concatenate, zip(*partial_counts))
            keys, inverse = np.unique(keys, return_inverse=True)
            partial_counts = [(keys, np.bincount(inverse, counts).astype(np.int64))]
    keys, counts = partial_counts[0]
    return (keys >> 32).view(np.int64), (keys & LOW_32_BITS_MASK).view(np.int64), counts


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of up to ``max_n`` characters for each language, in descending frequency order."""

    grams: dict[str, list[int]]
    size: int
    max_n: int

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Predict the language of a text column as a ``lang_pred, score`` struct, using only each row's full text.

        Selects the nearest language by out-of-place distance, breaking ties by name. The score is 1 for
        identical profiles and 0 if they share no n-grams. Texts that are null or contain no letters get
        ``und`` and 0, as do all texts if no profiles were learned.
        """
        prepare_workers(spark)
        broadcast_profiles = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                row_slices = slices_by_size(
                    texts, _SLICE_CHARACTERS - 2048, max_rows=1024
                )
                yield pa.concat_arrays(
                    [
                        broadcast_profiles.value._nearest(texts[row_slice])
                        for row_slice in row_slices
                    ]
                )

        return nearest_language(make_valid_utf8(text))

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        code_points, char_rows = _to_code_points(texts)
        rows, grams, ranks = self._top_grams(
            *_count_ngrams(code_points, char_rows, self.max_n)
        )
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        max_distance = (
            np.maximum(np.bincount(rows, minlength=len(texts)), 1) * self.size
        )
        has_letter = np.logical_or.reduceat(
            _build_char_tables()[1][code_points], find_runs(char_rows)[0]
        )
        best_languages = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.full(len(texts), -1.0)
        for language, profile in sorted(self.grams.items()):
            _, matched_indices, matched_ranks = np.intersect1d(
                unique_grams, profile, assume_unique=True, return_indices=True
            )
            profile_ranks = np.full(len(unique_grams), 2 * self.size)
            profile_ranks[matched_indices] = matched_ranks
            out_of_place = np.minimum(np.abs(profile_ranks[inverse] - ranks), self.size)
            score = 1 - np.bincount(rows, out_of_place, len(texts)) / max_distance
            is_better = has_letter & (score > best_scores)
            best_languages[is_better], best_scores[is_better] = (
                language,
                score[is_better],
            )
        return pa.StructArray.from_arrays(
            [pa.array(best_languages, pa.string()), best_scores.clip(0)],
            ["lang_pred", "score"],
        )

    def _top_grams(
        self, rows: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``row, gram, rank`` for each row's most frequent n-grams. Ties are broken by hash, as in training."""
        max_count = counts.max(initial=0)
        sorted_keys = np.sort(((rows * max_count + max_count - counts) << 32) | grams)
        ranks = ranges(0, find_runs(rows)[1])
        is_top = ranks < self.size
        return rows[is_top], sorted_keys[is_top] & int(LOW_32_BITS_MASK), ranks[is_top]


def _count_ngrams_by_id(
    ids: np.ndarray, texts: pa.Array, max_n: int
) -> list[np.ndarray]:
    """Return ``id, gram, count``, summing n-gram counts over texts with the same id."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    code_points, rows = _to_code_points(texts)
    rows, grams, counts = _count_ngrams(
        code_points, inverse.astype(np.uint16)[rows], max_n
    )
    return [unique_ids[rows], grams, counts]


def learn_profiles(
    docs: DataFrame,
    docs_per_language: int | None = 2000,
    profile_size: int = 400,
    max_n: int = 4,
) -> LanguageProfiles:
    """Train a profile for each ``lang`` value on the full texts of at most ``docs_per_language`` documents.

    Pass ``None`` to train on all documents. Documents with a null ``lang`` or ``text`` are skipped. See the
    package docstring for how malformed rows are handled.
    """
    docs = deduplicate_by_id(
        docs.select("doc_id", "text", col("lang").alias("label"))
    ).dropna()
    labels = docs.select("doc_id", "label")
    if docs_per_language is not None:
        labels = sample_per_label(labels, docs_per_language)
    languages = [
        row.label
        for row in labels.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if docs_per_language is not None:
        sampled_labels = (
            broadcast(labels)
            if len(languages) * docs_per_language <= 1_000_000
            else labels
        )
        docs = docs.drop("label").join(sampled_labels, "doc_id")
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("label")) - 1
    )
    training_texts = docs.select(language_index.alias("doc_id"), "text")
    counts = map_texts(
        training_texts,
        partial(_count_ngrams_by_id, max_n=max_n),
        "language long, gram long, count long",
    )
    counts = counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "gram")
    )
    top_grams = counts.select("language", rank.alias("rank"), "gram").filter(
        col("rank") <= profile_size
    )
    grams: dict[str, list[int]] = {}
    for language, _, gram in sorted(top_grams.collect()):
        grams.setdefault(languages[language], []).append(gram)
    return LanguageProfiles(grams, profile_size, max_n)


def predict_with_labels(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return a materialized table of ``doc_id, lang, lang_pred, score`` for every document."""
    docs = deduplicate_by_id(docs.select("doc_id", "text", "lang"))
    prediction = profiles.identify(docs.sparkSession, col("text"))
    return materialize(
        docs.withColumn("guess", prediction).select("doc_id", "lang", "guess.*")
    )


def median_scores(predictions: DataFrame) -> DataFrame:
    """Return ``lang_pred, usual_score``: the exact median score of each language's correct predictions.

    ``predictions`` is the output of ``predict_with_labels``.
    """
    counts = materialize(
        predictions.filter(col("lang_pred") == col("lang"))
        .groupBy("lang_pred", "score")
        .count()
    )
    cumulative_counts = with_window_columns(
        counts,
        ["lang_pred"],
        ["score"],
        reached=running_sum("count"),
        overall=key_total("count"),
    )
    median_rows = cumulative_counts.filter(
        (col("overall") / 2).between(col("reached") - col("count"), col("reached"))
    )
    return median_rows.groupBy("lang_pred").agg(avg("score").alias("usual_score"))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` per document, without shuffling texts. See ``LanguageProfiles.identify``."""
    prediction = profiles.identify(docs.sparkSession, col("text"))
    return (
        document_texts(docs)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )
