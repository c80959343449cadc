"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
    zip_with,
)

from bankloom.llm.arrays import (
    ODD_MULTIPLIER,
    TokenizedTexts,
    sliding_uint64,
    mix64,
    ranges,
    find_runs,
    sliding_window_argmin,
)
from bankloom.llm.corpus import document_texts, map_texts
from bankloom.sources.folders import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# The broadcast bitmap filter takes 8 MB regardless of the benchmark size.
FILTER_BITS = 1 << 26

_FINGERPRINT_SCHEMA = "doc_id long, n_words long, prints array<struct<fingerprint: long, width: int, start: long, passage: string>>"


def _word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. This suffices because matches are verified later."""
    blocks = sliding_uint64(words.joined)
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds) - 1
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    head = blocks[starts] << excess_bits
    tail = blocks[starts + np.maximum(lengths - 8, 0)] << excess_bits
    return mix64(mix64(head) + tail + lengths.view(np.uint64))


def _winnow(
    words: TokenizedTexts,
    hashes: np.ndarray,
    width: int,
    gram_words: int,
    rows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return ``row, fingerprint, start, stop`` for each word span whose windows select the same min-hash k-gram."""
    gram_words = min(gram_words, width)
    gram_hashes = hashes
    for shift in range(1, gram_words):
        gram_hashes = gram_hashes[:-1] * ODD_MULTIPLIER + hashes[shift:]
    window_starts = ranges(words.firsts[rows], np.diff(words.firsts)[rows] - width + 1)
    min_indices = sliding_window_argmin(gram_hashes, width - gram_words + 1)[
        window_starts
    ]
    run_starts, run_lengths = find_runs(min_indices)
    span_starts = window_starts[run_starts]
    row_indices = np.searchsorted(words.firsts, span_starts, "right") - 1
    return (
        row_indices,
        gram_hashes[min_indices[run_starts]].view(np.int64),
        span_starts,
        span_starts + run_lengths + width - 1,
    )


def _fingerprint_texts(
    ids: np.ndarray,
    texts: pa.Array,
    widths: Sequence[int],
    gram_words: int,
    wanted: np.ndarray | None,
) -> list:
    """Compute the ``_FINGERPRINT_SCHEMA`` columns. Each fingerprint includes the passage that its windows cover.

    Documents are winnowed at every width, keeping only fingerprints whose bit is set in the ``wanted`` bitmap.
    Benchmark items (``wanted=None``) are winnowed at the largest width that fits and are not filtered.
    """
    words = TokenizedTexts.of(texts, SEPARATORS)
    hashes = _word_hashes(words)
    n_words = np.diff(words.firsts)
    fingerprints: list[list[tuple]] = [[] for _ in ids]
    for width in widths:
        rows = np.flatnonzero(
            np.minimum(n_words, max(widths)) == width
            if wanted is None
            else n_words >= width
        )
        candidates = np.stack(_winnow(words, hashes, width, gram_words, rows), axis=1)
        if wanted is not None:
            bit_indices = candidates[:, 1] % FILTER_BITS
            candidates = candidates[
                (wanted[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            ]
        for row, fingerprint, start, stop in candidates.tolist():
            passage = (
                words.joined[words.bounds[start] : words.bounds[stop] - 1]
                .tobytes()
                .decode()
            )
            fingerprints[row].append(
                (fingerprint, width, start - int(words.firsts[row]), passage)
            )
    return [ids, n_words, fingerprints]


def _fingerprint_items(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return the materialized fingerprints of all benchmark items, with ``item_id`` renamed to ``doc_id``.

    Python workers receive a numeric surrogate key instead of the item id.
    """
    items = benchmark.select("item_id", "text").dropna()
    keyed_items = materialize(items.withColumn("doc_id", monotonically_increasing_id()))
    fingerprint_batch = partial(
        _fingerprint_texts,
        widths=range(1, window_words + 1),
        gram_words=gram_words,
        wanted=None,
    )
    fingerprints = map_texts(keyed_items, fingerprint_batch, _FINGERPRINT_SCHEMA).join(
        keyed_items.drop("text"), "doc_id"
    )
    return materialize(
        fingerprints.select(col("item_id").alias("doc_id"), inline("prints"))
    )


def _build_bitmap_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap of ``FILTER_BITS`` bits, packed into 64-bit blocks, with one bit set per fingerprint."""
    bit_indices = fingerprints.select(
        pmod("fingerprint", lit(FILTER_BITS)).cast("int").alias("bit")
    )
    blocks = (
        bit_indices.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitmap


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into the windows that selected it, as ``doc_id, start, width, window``."""
    passages = fingerprints.select(
        "doc_id", "start", "width", split("passage", " ").alias("words")
    )
    windows = expr(
        "transform(sequence(1, size(words) - width + 1), at -> array_join(slice(words, at, width), ' '))"
    )
    exploded = passages.select(
        "doc_id", "start", "width", posexplode(windows).alias("shift", "window")
    )
    return exploded.selectExpr("doc_id", "start + shift AS start", "width", "window")


def _union_arrays(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _windows_with_items(item_fingerprints: DataFrame) -> DataFrame:
    """Return each distinct ``window`` with its ``item_ids`` and ``holders``, a join key hashed from those ids."""
    windows = (
        _expand_to_windows(item_fingerprints)
        .groupBy("window")
        .agg(sort_array(collect_set("doc_id")).alias("item_ids"))
    )
    return materialize(
        windows.withColumn("holders", unhex(sha2(to_json("item_ids"), 256)))
    )


def _merge_spans(positions: Column) -> Column:
    """Merge a sorted array of distinct word positions into maximal contiguous ``start, end`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for every document.

    A window is ``window_words`` consecutive words of an ``item_id, text`` row of ``benchmark``, or the whole item
    if it is shorter. A document word is a hit if it falls within an occurrence of a window; ``spans`` are the
    runs of hits, zero-based with exclusive ends. A document is contaminated if it has at least one hit and at
    least ``min_percent`` percent of its words are hits. Matching ignores ASCII case.

    Both sides keep the minimum hash over the k-grams of ``gram_words`` words in each window, so a shared window
    always produces a shared fingerprint. Documents are scanned once and never shuffled: a fixed-size bitmap
    prefilters fingerprints before the join, and the matches are expanded to windows and verified as text.
    Windows are deduplicated across items, so an instruction prefix shared by every item does not cause join
    fan-out.

    Item ids may be numeric or strings, and their type is preserved. Null texts have no words. Items without an id
    or words are ignored, and all rows with the same item id count toward that id. See the package docstring for
    how malformed documents are handled.
    """
    item_fingerprints = _fingerprint_items(benchmark, window_words, gram_words)
    widths = item_fingerprints.agg(collect_set("width")).first()[0]
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints)
    )

    def fingerprint_documents(ids: np.ndarray, texts: pa.Array) -> list:
        return _fingerprint_texts(
            ids, texts, widths, gram_words, broadcast_bitmap.value
        )

    doc_fingerprints = materialize(
        map_texts(document_texts(docs), fingerprint_documents, _FINGERPRINT_SCHEMA)
    )
    candidates = doc_fingerprints.select("doc_id", inline("prints")).join(
        item_fingerprints, ["fingerprint", "width"], "left_semi"
    )
    windows = _windows_with_items(item_fingerprints)
    occurrences = collect_set(struct("start", "width"))
    hit_positions = transform(
        occurrences, lambda span: sequence(span.start, span.start + span.width - 1)
    )
    matches = (
        _expand_to_windows(candidates)
        .join(windows.select("window", "holders"), "window")
        .groupBy("doc_id", "holders")
        .agg(_union_arrays(hit_positions).alias("hit_words"))
    )
    # Materialize both sides so Spark can split skewed join partitions when a passage appears in many documents.
    matches = (
        materialize(matches)
        .join(materialize(windows.drop("window").distinct()), "holders")
        .groupBy("doc_id")
    )
    matches = matches.agg(
        *[
            _union_arrays(collect_list(name)).alias(name)
            for name in ("hit_words", "item_ids")
        ]
    )
    report = doc_fingerprints.select("doc_id", "n_words").join(
        matches, "doc_id", "left"
    )
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
    )
    n_hit = size("hit_words").cast("long")
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _merge_spans(col("hit_words")).alias("spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )
