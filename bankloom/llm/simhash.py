"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from bankloom.llm.arrays import ASCII_WHITE_SPACE, TokenizedTexts, ranges, find_runs
from bankloom.llm.corpus import document_texts, map_batches, map_texts
from bankloom.operators.graph import connected_components
from bankloom.sources.folders import materialize

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 15
# Each lookup shuffles one row, which is assumed to cost as much as verifying this many candidate matches.
_MATCHES_PER_LOOKUP = 10


def _compute_fingerprints(
    ids: np.ndarray, texts: pa.Array, shingle_words: int
) -> list[np.ndarray]:
    words = TokenizedTexts.of(texts, ASCII_WHITE_SPACE)
    text_bytes = words.joined.tobytes()
    n_words = np.diff(words.firsts)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    rows = np.repeat(np.arange(len(ids)), n_shingles)
    first_words = ranges(words.firsts[:-1], n_shingles)
    bit_counts = np.zeros((len(ids), BITS), np.int64)
    for offset in range(0, len(rows), _SHINGLES_PER_STEP):
        row = rows[offset : offset + _SHINGLES_PER_STEP]
        first_word = first_words[offset : offset + _SHINGLES_PER_STEP]
        ends = words.bounds[first_word + np.minimum(n_words[row], shingle_words)] - 1
        spans = zip(words.bounds[first_word].tolist(), ends.tolist())
        hashes = np.array(
            [xxh64_intdigest(text_bytes[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        row_starts = find_runs(row)[0]
        # Count four bit positions at once in separate 16-bit lanes; _SHINGLES_PER_STEP is too small to overflow them.
        for bit in range(16):
            lanes = np.add.reduceat((hashes >> bit) & 0x0001000100010001, row_starts)
            bit_counts[row[row_starts], bit::16] += lanes.view("<u2").reshape(-1, 4)
    majority = 2 * bit_counts > n_shingles[:, None]
    return [ids, np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id, fingerprint``, where a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle is counted. A text
    with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(
        document_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def _to_signed_int64(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _iter_segments(max_distance: int, segments: int) -> Iterator[tuple[list[int], int]]:
    """Yield the single-bit masks and Hamming radius of each segment to search."""
    for segment in range(min(segments, max_distance + 1)):
        bits = [
            1 << bit
            for bit in range(
                segment * BITS // segments, (segment + 1) * BITS // segments
            )
        ]
        yield bits, (max_distance - segment) // segments


def hamming_balls(max_distance: int, segments: int) -> list[tuple[int, list[int]]]:
    """Return the bit mask and the bit-flip patterns to probe for each segment to search.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``. By the pigeonhole principle, two
    fingerprints within that distance are within the search radius in at least one segment.
    """
    balls = []
    for bits, radius in _iter_segments(max_distance, segments):
        flips = [
            _to_signed_int64(sum(subset))
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
        balls.append((_to_signed_int64(sum(bits)), flips))
    return balls


def choose_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the segment count that minimizes the expected search cost for ``n_fingerprints`` distinct fingerprints.

    Short segments have small Hamming balls and need few lookups, but their key collisions grow quadratically
    with corpus size, so larger corpora get longer keys. The choice affects only cost, not which matches are found.
    """

    def estimate_cost(segments: int) -> float:
        total = 0.0
        for bits, radius in _iter_segments(max_distance, segments):
            lookups = sum(comb(len(bits), size) for size in range(radius + 1))
            total += lookups * (_MATCHES_PER_LOOKUP + n_fingerprints / 2 ** len(bits))
        return total

    # More segments would save few lookups, and near duplicates would turn the shorter keys into hot keys.
    return min(range(1, max_distance // 2 + 2), key=estimate_cost)


def _spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Reduce each batch of ``node, matches`` rows to a spanning forest with the same connected components."""
    for batch in batches:
        matches = batch["matches"]
        endpoints = [
            np.repeat(batch["node"].to_numpy(), matches.value_lengths()),
            matches.flatten().to_numpy(),
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots, (left, right) = np.arange(len(nodes)), node_indices.reshape(2, -1)
        while len(left):
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((next_roots := roots[roots]) != roots).any():
                roots = next_roots
            unmerged = roots[left] != roots[right]
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
        non_root = nodes[roots] != nodes
        yield [nodes[non_root], nodes[roots[non_root]]]


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    segments: int | None = None,
    page_size: int = 1024,
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as the graph of pairs within ``max_distance``.

    ``nodes`` is a materialized ``node, fingerprint`` table of distinct fingerprints. Fingerprints are indexed by
    the bits of each segment. Each fingerprint probes every key in a small Hamming ball around its own key, and
    candidates are verified on all 64 bits. Hot keys are salted into pages of about ``page_size`` fingerprints, all
    of which are searched. Pairs in dense clusters are reduced to spanning edges within each task.

    The result does not depend on ``segments``, which defaults to ``choose_segment_count`` for the table's size.
    """
    segments = segments or choose_segment_count(nodes.count(), max_distance)
    balls = expr(
        "array({})".format(
            ", ".join(
                f"struct({segment} AS segment, {mask}L AS mask, array({', '.join(f'{f}L' for f in flips)}) AS flips)"
                for segment, (mask, flips) in enumerate(
                    hamming_balls(max_distance, segments)
                )
            )
        )
    )
    keyed = nodes.select("node", "fingerprint", inline(balls)).withColumn(
        "key", expr("fingerprint & mask")
    )
    hot_keys = materialize(
        keyed.groupBy("segment", "key").count().filter(col("count") > page_size)
    )
    page = pmod(xxhash64("fingerprint"), ceil(col("count") / page_size))
    segment_index = materialize(
        keyed.join(hot_keys, ["segment", "key"], "left")
        .groupBy("segment", "key", page.alias("page"))
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
    )
    # Hamming distance is symmetric, so for each pair of keys only the larger needs to probe the smaller.
    lookups = (
        keyed.select(
            "node", "fingerprint", "segment", "key", explode("flips").alias("flip")
        )
        .filter("key ^ flip <= key")
        .selectExpr("node", "fingerprint", "segment", "key ^ flip AS key")
    )
    neighbors = F.filter(
        "members",
        lambda m: bit_count(m.fingerprint.bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        ),
    )
    matches = lookups.join(segment_index, ["segment", "key"]).select(
        "node", neighbors["node"].alias("matches")
    )
    return map_batches(
        matches.filter(F.size("matches") > 0), _spanning_edges, "src long, dst long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    segments: int | None = None,
    page_size: int = 1024,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the document's connected component, to ``doc_id, fingerprint`` rows."""
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance, segments, page_size)
    )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("group", "node").alias("component_id")
    )
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component
    is labeled with its smallest id. The search has no false negatives. Exact duplicates share a fingerprint and are
    searched once. Null, empty and whitespace-only texts have fingerprint zero and are linked like any other. See the
    package docstring for how irregular rows are handled.
    """
    return group_fingerprints(
        simhash_fingerprints(docs, shingle_words), max_distance, segments
    )
