"""Line-level deduplication: remove blocks of lines shared with an earlier document using pairwise patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from bankloom.llm.arrays import mix64, lengths_to_offsets
from bankloom.llm.corpus import document_texts, freeing_shuffles, map_batches
from bankloom.sources.folders import materialize

LINE_PADDING = " \t\v\f\r"


def _unique_line_positions(
    lines: Sequence[int], start: int, stop: int
) -> dict[int, int | None]:
    positions: dict[int, int | None] = {}
    for pos in range(start, stop):
        positions[lines[pos]] = None if lines[pos] in positions else pos
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs that is increasing in the second element, using patience sorting."""
    pile_tops: list[int] = []
    predecessors = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def patience_alignment(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs of lines matched by patience diff, increasing on both sides.

    The common prefix and suffix are matched first. In the remainder, the longest common subsequence of lines that
    occur exactly once on each side is matched, and the process repeats on the gaps between those lines.
    """
    aligned = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, a_stop, b, b_stop = gaps.pop()
        while a < a_stop and b < b_stop and left[a] == right[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_stop and b < b_stop and left[a_stop - 1] == right[b_stop - 1]:
            a_stop, b_stop = a_stop - 1, b_stop - 1
            aligned.append((a_stop, b_stop))
        if a == a_stop or b == b_stop:
            continue
        right_positions = _unique_line_positions(right, b, b_stop)
        pairs = [
            (pos, right_positions.get(line))
            for line, pos in _unique_line_positions(left, a, a_stop).items()
        ]
        matches = _longest_increasing_subsequence(
            [pair for pair in pairs if None not in pair]
        )
        aligned += matches
        if matches:
            bounds = [(a - 1, b - 1), *matches, (a_stop, b_stop)]
            gaps += [
                (low[0] + 1, high[0], low[1] + 1, high[1])
                for low, high in zip(bounds, bounds[1:])
            ]
    return sorted(aligned)


def _match_anchored_lines(
    lines: list[int], partner_lines: list[int], anchors: list[list[int]]
) -> Iterator[int]:
    """Yield the line indices of each ``start, stop, partner_start`` anchor whose run is equal in both documents."""
    covered_end = 0
    for start, stop, partner_start in sorted(
        anchors, key=lambda anchor: (anchor[0], -anchor[1])
    ):
        if (
            stop > covered_end
            and lines[start:stop]
            == partner_lines[partner_start : partner_start + stop - start]
        ):
            yield from range(max(start, covered_end), stop)
            covered_end = stop


def _find_common_blocks(
    batches: Iterator[pa.RecordBatch], min_block_bytes: int
) -> Iterator[list]:
    for batch in batches:
        removed = []
        for *fields, anchors in zip(
            batch["checks"], batch["sizes"], batch["partner_checks"], batch["anchors"]
        ):
            lines, sizes, partner_lines = (
                field.values.to_numpy().tolist() for field in fields
            )
            aligned = enumerate(patience_alignment(lines, partner_lines))
            diagonals = groupby(
                aligned, lambda item: (item[1][0] - item[0], item[1][1] - item[0])
            )
            blocks = ([pos for _, (pos, _) in block] for _, block in diagonals)
            large_blocks = (
                block
                for block in blocks
                if sum(sizes[pos] for pos in block) >= min_block_bytes
            )
            positions = {pos for block in large_blocks for pos in block}
            removed.append(
                list(
                    positions.union(
                        _match_anchored_lines(lines, partner_lines, anchors.as_py())
                    )
                )
            )
        yield [batch["doc_id"], batch["partner_id"], removed]


def _hash_runs(
    keys: np.ndarray, sizes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each run's length and its non-blank lines with their positions, so blank lines add no iterations."""
    non_blank = np.append(np.flatnonzero(sizes), len(sizes))
    hashes = mix64((stops - starts).astype(np.uint64))
    active = np.arange(len(starts))
    cursors = np.searchsorted(non_blank, starts)
    while len(active):
        in_run = non_blank[cursors] < stops[active]
        active, cursors = active[in_run], cursors[in_run]
        positions = (non_blank[cursors] - starts[active]).astype(np.uint64)
        hashes[active] = mix64(
            mix64(hashes[active] + positions) ^ keys[non_blank[cursors]].view(np.uint64)
        )
        cursors += 1
    return hashes.view(np.int64)


def _find_shortest_runs(
    batches: Iterator[pa.RecordBatch], min_block_bytes: int
) -> Iterator[list]:
    """Yield ``doc_id, key, start, stop`` for the shortest ``min_block_bytes`` runs starting and ending at each line."""
    for batch in batches:
        keys, sizes = (batch[name].flatten().to_numpy() for name in ("keys", "sizes"))
        counts = batch["sizes"].value_lengths().to_numpy()
        doc_starts = lengths_to_offsets(counts)
        offsets = lengths_to_offsets(sizes)
        pos = np.arange(len(sizes))
        fwd_stops = np.maximum(
            np.searchsorted(offsets, offsets[:-1] + min_block_bytes), pos + 1
        )
        bwd_starts = np.minimum(
            np.searchsorted(offsets, offsets[1:] - min_block_bytes, "right") - 1, pos
        )
        rows = np.repeat(np.arange(len(counts)), counts)
        fwd_mask = fwd_stops <= doc_starts[rows + 1]
        bwd_mask = (bwd_starts >= doc_starts[rows]) & (fwd_stops[bwd_starts] != pos + 1)
        starts = np.append(pos[fwd_mask], bwd_starts[bwd_mask])
        stops = np.append(fwd_stops[fwd_mask], pos[bwd_mask] + 1)
        doc_ids = batch["doc_id"].to_numpy()[rows[starts]]
        doc_start = doc_starts[rows[starts]]
        yield [
            doc_ids,
            _hash_runs(keys, sizes, starts, stops),
            starts - doc_start,
            stops - doc_start,
        ]


def find_duplicate_runs(line_hashes: DataFrame, min_block_bytes: int) -> DataFrame:
    """Return ``doc_id, partner_id, anchor`` for each shortest ``min_block_bytes`` run found in an earlier document.

    The partner is the first document containing the run, and the anchor is ``[start, stop, partner_start]``. Every
    line of a duplicate block belongs to such a run within that block, so checking two runs per line finds everything
    an all-pairs comparison would.
    """
    find_runs = partial(_find_shortest_runs, min_block_bytes=min_block_bytes)
    runs = materialize(
        map_batches(
            line_hashes.drop("checks"),
            find_runs,
            "doc_id long, key long, start int, stop int",
        )
    )
    run_stats = runs.groupBy("key").agg(
        F.min("doc_id").alias("partner_id"),
        min_by("start", "doc_id").alias("partner_start"),
        F.max("doc_id").alias("last_id"),
    )
    shared = runs.join(
        materialize(run_stats.filter("partner_id < last_id")), "key"
    ).filter("partner_id < doc_id")
    return shared.select(
        "doc_id", "partner_id", array("start", "stop", "partner_start").alias("anchor")
    )


def find_overlapping_pairs(
    line_hashes: DataFrame, rare_docs: int, min_rare_bytes: int, min_block_bytes: int
) -> DataFrame:
    """Return candidate ``doc_id, partner_id`` pairs from a materialized table of line ``keys`` and ``sizes``.

    Each line is matched only to the first document containing it, so a document has at most one partner per line,
    regardless of how many duplicates exist.
    """
    lines = line_hashes.select(
        "doc_id", inline(arrays_zip("keys", "sizes")).alias("key", "size")
    ).filter("size > 0")
    lines = materialize(lines.distinct())
    line_stats = lines.groupBy("key").agg(
        F.min("doc_id").alias("partner_id"), count("*").alias("n_docs")
    )
    shared = lines.join(materialize(line_stats.filter("n_docs > 1")), "key").filter(
        "partner_id < doc_id"
    )
    rare_bytes = F.sum(when(col("n_docs") <= rare_docs, col("size")))
    overlaps = (rare_bytes >= min_rare_bytes) | (F.sum("size") >= min_block_bytes)
    return (
        shared.groupBy("doc_id", "partner_id")
        .agg(overlaps.alias("overlaps"))
        .filter("overlaps")
        .drop("overlaps")
    )


def remove_aligned_blocks(
    docs: DataFrame,
    rare_docs: int = 100,
    min_rare_bytes: int = 20,
    min_block_bytes: int = 50,
) -> DataFrame:
    """Remove blocks duplicated from earlier documents; return ``doc_id, text, n_lines, n_removed_lines, partner_ids``.

    Lines are split on line feeds and trimmed before comparison. A document is paired with the first document that
    contains its rare lines (those in at most ``rare_docs`` documents) if they total at least ``min_rare_bytes``. With
    more frequent lines, the threshold is ``min_block_bytes``. Each pair is aligned, and every run of aligned lines of
    at least ``min_block_bytes`` is removed from the document with the higher id. A single alignment misses moved and
    repeated blocks, so each shortest run of that size is also matched against its own first occurrence.

    As a result, a line is removed if and only if it belongs to a run of at least ``min_block_bytes`` that appears in
    one or more earlier documents. All alignments use the original input, so the first document containing a line
    always keeps it.

    Pairing and alignment use two independent 64-bit line hashes, so the text itself is never sent to Python workers.
    Null text is treated as an empty string, which counts as one empty line. See the package docstring for how
    irregular rows are handled.
    """
    texts = document_texts(docs)
    lines = split("text", "\n")
    trimmed = texts.withColumn(
        "lines", transform(lines, lambda line: btrim(line, lit(LINE_PADDING)))
    )
    with freeing_shuffles(docs.sparkSession):
        line_hashes = materialize(
            trimmed.select(
                "doc_id",
                transform("lines", lambda line: xxhash64(line)).alias("keys"),
                transform("lines", lambda line: xxhash64(lit(1), line)).alias("checks"),
                transform("lines", lambda line: octet_length(line)).alias("sizes"),
            )
        )
        pairs = (
            find_overlapping_pairs(
                line_hashes, rare_docs, min_rare_bytes, min_block_bytes
            )
            .unionByName(
                find_duplicate_runs(line_hashes, min_block_bytes),
                allowMissingColumns=True,
            )
            .groupBy("doc_id", "partner_id")
            .agg(collect_list("anchor").alias("anchors"))
            .join(line_hashes.drop("keys"), "doc_id")
            .join(
                line_hashes.selectExpr(
                    "doc_id AS partner_id", "checks AS partner_checks"
                ),
                "partner_id",
            )
        )
        find_blocks = partial(_find_common_blocks, min_block_bytes=min_block_bytes)
        blocks = map_batches(
            pairs, find_blocks, "doc_id long, partner_id long, removed array<int>"
        )
        removals = materialize(
            blocks.select("doc_id", "partner_id", explode("removed").alias("line"))
            .groupBy("doc_id")
            .agg(
                collect_set("line").alias("removed"),
                sort_array(collect_set("partner_id")).alias("partner_ids"),
            )
        )
    joined = texts.join(removals.hint("shuffle_hash"), "doc_id", "left").withColumn(
        "lines", lines
    )
    kept_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    )
    return joined.select(
        "doc_id",
        when(col("removed").isNull(), col("text"))
        .otherwise(array_join(kept_lines, "\n"))
        .alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
        coalesce("partner_ids", array()).alias("partner_ids"),
    )
