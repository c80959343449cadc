"""Exact substring deduplication with a log-structured set of suffix arrays (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-scanned against the existing levels for long matches
and then stored as a new level. Levels of equal size are merged, so ``n`` batches leave about ``log n`` levels. A level
is a bucketed table with one row per shard: only new suffixes are shuffled, and levels are joined without a shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    percentile_approx,
    pmod,
    shiftleft,
    xxhash64,
)

from bankloom.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    find_runs,
)
from bankloom.llm.corpus import (
    corpus_size,
    document_texts,
    freeing_shuffles,
    map_batches,
    iter_text_slices,
)
from bankloom.llm.suffixes import ECHO, SAMPLED, Suffixes, SuffixLayout
from bankloom.operators.columns import union_all
from bankloom.sources.folders import Folder, new_scratch_path

# Target bytes of source text per shard, and shards per bucket (one scan task processes one bucket).
SHARD_TEXT_BYTES, SHARDS_PER_BUCKET = 2 << 20, 12
# Suffixes a task partitions at a time, and the maximum number of output blocks. More shards require more passes.
DEALT_SUFFIXES, FAN_OUT = 150_000, 512
MAX_CROWDED_ANCHORS = 100_000

BLOCKS = "shard long, block binary"
MATCHES = "doc_id long, origin int, start int, end int, shift int"
# Parquet write options: blocks are already compressed, and only a few of them fill a row group.
_BLOCK_FILES = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def _coalesce_suffixes(chunks: Iterable[Suffixes]) -> Iterator[Suffixes]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk.text)
        if count >= DEALT_SUFFIXES:
            combined = Suffixes.joined(buffer)
            buffer = []
            count = 0
            yield combined
    if buffer:
        yield Suffixes.joined(buffer)


def _extract_suffixes(
    layout: SuffixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Suffixes]:
    for suffixes in _coalesce_suffixes(
        chunk
        for texts in iter_text_slices(batches, 1 << 20)
        for chunk in layout.sample(*texts)
    ):
        layout.settle_repeats(suffixes)
        yield suffixes


def _unpack_blocks(blocks: Iterable[pa.BinaryScalar]) -> list[Suffixes]:
    return [Suffixes.unpack(block.as_buffer()) for block in blocks if block.is_valid]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    return (row for batch in batches for row in zip(*batch.columns))


def plan_layout(
    texts: DataFrame,
    length: int = 50,
    crowded_from: int = 100_000,
    sample_one_in: int = 500,
) -> SuffixLayout:
    """Choose the shard count for ``doc_id, text`` rows and detect the hot anchors that would cause shard skew.

    Hot anchors are estimated from a sample. They only affect which shard compares a substring, not the result.
    """
    layout = SuffixLayout(length, corpus_size(texts)[1] // SHARD_TEXT_BYTES + 1)

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for suffixes in _extract_suffixes(layout, batches):
            hashes = layout.anchor_hashes(suffixes)[
                suffixes.pointers["kind"] == SAMPLED
            ]
            yield np.unique(hashes.view(np.int64), return_counts=True)

    sample = texts.filter(pmod(xxhash64("doc_id"), sample_one_in) == 0)
    counts = (
        map_batches(sample, count_anchors, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
    )
    hot_anchors = counts.filter(col("n") * sample_one_in >= crowded_from).orderBy(
        desc("n"), "anchor"
    )
    num_shards = max(
        layout.shards, 2 * texts.sparkSession.sparkContext.defaultParallelism
    )
    return SuffixLayout(
        length,
        num_shards,
        tuple(row.anchor for row in hot_anchors.take(MAX_CROWDED_ANCHORS)),
    )


def _partition_suffixes(texts: DataFrame, layout: SuffixLayout) -> DataFrame:
    """Partition suffixes into unsorted blocks, many per shard. Multi-pass radix partitioning keeps shuffled blocks large."""

    def partition_chunks(chunks: Iterator[Suffixes], stride: int) -> Iterator[list]:
        for suffixes in chunks:
            keys = layout.shard_of(suffixes) // stride
            order = np.argsort(keys)
            starts = find_runs(keys[order])[0]
            yield [
                keys[order[starts]],
                [
                    suffixes.take(np.sort(rows)).pack()
                    for rows in np.split(order, starts[1:])
                ],
            ]

    def repartition_blocks(blocks: DataFrame, stride: int) -> DataFrame:
        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return partition_chunks(
                _coalesce_suffixes(
                    Suffixes.unpack(block.as_buffer()) for _, block in _rows(batches)
                ),
                stride,
            )

        return map_batches(
            blocks.hint("rebalance", "shard").sortWithinPartitions("shard"),
            split_blocks,
            BLOCKS,
        )

    strides = [1]
    while strides[0] * FAN_OUT < layout.shards:
        strides.insert(0, strides[0] * FAN_OUT)
    first_pass = map_batches(
        texts,
        lambda batches: partition_chunks(
            _extract_suffixes(layout, batches), strides[0]
        ),
        BLOCKS,
    )
    return reduce(repartition_blocks, strides[1:], first_pass)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The tables are external, so dropping one keeps its files.
    """
    name = f"suffix_level_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class SuffixIndex:
    """A leveled suffix index in a shared ``folder``, with one writer at a time. A new index requires a ``layout``.

    Each batch or merge is committed by publishing a small state file, so an interrupted job leaves the index at
    its last commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: SuffixLayout | None = None
    ):
        self.spark, self.folder = spark, folder
        self._states = Folder(spark, f"{folder}/states")
        self._levels = Folder(spark, f"{folder}/levels")
        state_files = self._states.names()
        if not state_files and layout is None:
            raise ValueError(
                f"There is no index at {folder}, and no layout for a new one"
            )
        state = (
            json.loads(self._states.read_text(state_files[-1]))
            if state_files
            else {"levels": [], "batches": {}}
        )
        self.layout = SuffixLayout(**state["layout"]) if state_files else layout
        self.levels: list[tuple[int, str]] = state["levels"]
        self._batches: dict[str, str] = state["batches"]
        min_buckets = min(self.layout.shards, 2 * spark.sparkContext.defaultParallelism)
        self._buckets: int = state.get(
            "buckets",
            min(max(min_buckets, self.layout.shards // SHARDS_PER_BUCKET), 99_999),
        )

    def add(self, name: str, docs: DataFrame) -> DataFrame:
        """Index a batch and return its duplicate byte ranges as ``doc_id, start, end``; the ranges may overlap.

        A substring is a duplicate if it occurs in an earlier batch, or in a document with a smaller id in this one.
        The call is idempotent: adding the same ``name`` again changes nothing and returns the same ranges.
        """
        if name not in self._batches:
            self._merge_equal_levels()
            layout = self.layout

            def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
                return (
                    [[shard], [layout.sorted(_unpack_blocks(blocks)).pack()]]
                    for shard, blocks in _rows(batches)
                )

            with freeing_shuffles(self.spark):
                level_path = self._write_level(
                    map_batches(self._by_shard(docs), sort_shards, BLOCKS)
                )
            matches_path = self._store(
                self._scan(self._read_level(level_path).select("shard", array("block")))
            )
            self._commit(
                [*self.levels, (1, level_path)], {**self._batches, name: matches_path}
            )
        return self._ranges(self._batches[name])

    def match(self, docs: DataFrame) -> DataFrame:
        """Return the same ranges as ``add``, without storing the batch's suffix array as a level."""
        with freeing_shuffles(self.spark):
            return self._ranges(self._store(self._scan(self._by_shard(docs))))

    def _by_shard(self, docs: DataFrame) -> DataFrame:
        blocks = _partition_suffixes(document_texts(docs), self.layout)
        return (
            blocks.repartition(self._buckets, "shard")
            .groupBy("shard")
            .agg(collect_list("block"))
        )

    def _store(self, matches: DataFrame) -> str:
        path = f"{self.folder}/matches/{uuid.uuid4().hex}"
        matches.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
        return path

    def _ranges(self, path: str) -> DataFrame:
        matches = self.spark.read.schema(MATCHES).parquet(path)
        direct_matches = matches.filter("shift IS NULL").drop("shift")
        intra_doc_repeats = matches.filter("shift IS NOT NULL").drop("start", "end")
        propagated = direct_matches.filter("origin >= 0").join(
            intra_doc_repeats, ["doc_id", "origin"]
        )
        return direct_matches.drop("origin").union(
            propagated.selectExpr("doc_id", "start + shift", "end + shift")
        )

    def free_levels(self) -> None:
        """Clean up a single-use index: delete the levels that this instance wrote and keep the matches."""
        paths = [path for _, path in self.levels]
        self._commit([], self._batches)
        self._levels.free_own_children(paths)

    def _scan(self, shards: DataFrame) -> DataFrame:
        layout = self.layout

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for _, blocks, *levels in _rows(batches):
                batch = Suffixes.joined(_unpack_blocks(blocks))
                matches = layout.scan(batch, _unpack_blocks(levels))
                yield [*matches, pa.nulls(len(matches[0]), pa.int32())]
                repeats = batch.pointers.compress(batch.pointers["kind"] == ECHO)
                nulls = pa.nulls(len(repeats), pa.int32())
                shifts = repeats["anchor"] - repeats["left"] - repeats["origin"]
                yield [
                    repeats["doc_id"].copy(),
                    repeats["origin"].copy(),
                    nulls,
                    nulls,
                    shifts,
                ]

        return map_batches(
            self._beside(shards, [path for _, path in self.levels]),
            scan_shards,
            MATCHES,
        )

    def _merge_equal_levels(self) -> None:
        """Compact equal-sized levels, like carries in a binary counter.

        Compaction is deferred until the next batch is added, because it is unnecessary after the last one.
        """
        remaining = self.levels[:-1]
        to_merge = self.levels[-1:]
        while remaining and remaining[-1][0] == sum(size for size, _ in to_merge):
            to_merge.insert(0, remaining.pop())
        if len(to_merge) < 2:
            return
        layout, (sizes, paths) = self.layout, zip(*to_merge)

        def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard, *blocks in _rows(batches):
                if levels := _unpack_blocks(blocks):
                    yield [[shard], [layout.merge(levels).pack()]]

        shards = (
            self.spark.range(layout.shards)
            .toDF("shard")
            .repartition(self._buckets, "shard")
        )
        merged_path = self._write_level(
            map_batches(self._beside(shards, paths), merge_shards, BLOCKS)
        )
        self._commit([*remaining, (sum(sizes), merged_path)], self._batches)
        self._levels.free_own_children(paths)

    def _beside(self, shards: DataFrame, paths: Iterable[str]) -> DataFrame:
        """Left-join each level on ``shard``, adding one block column per level."""
        for i, path in enumerate(paths):
            shards = shards.join(
                self._read_level(path).toDF("shard", f"level_{i}").hint("merge"),
                "shard",
                "left",
            )
        return shards

    def _write_level(self, blocks: DataFrame) -> str:
        path = self._levels.own_child()
        with _temporary_table_name(self.spark) as name:
            blocks.write.bucketBy(self._buckets, "shard").saveAsTable(
                name, "parquet", path=path, **_BLOCK_FILES
            )
        return path

    def _read_level(self, path: str) -> DataFrame:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({BLOCKS}) USING parquet "
                f"CLUSTERED BY (shard) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _commit(self, levels: list[tuple[int, str]], batches: dict[str, str]) -> None:
        state = {
            "layout": asdict(self.layout),
            "buckets": self._buckets,
            "levels": levels,
            "batches": batches,
        }
        self._states.publish_text(
            f"{len(self._states.names()):08d}.json", json.dumps(state)
        )
        self.levels, self._batches = levels, batches


def _remove_ranges_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["text"])
        rows = np.repeat(
            np.arange(len(batch)), batch["ranges"].value_lengths().fill_null(0)
        )
        packed = batch["ranges"].flatten().to_numpy()
        # Leave a one-position gap between documents so that spans never merge across a document boundary.
        bases = offsets + np.arange(len(offsets))
        starts = np.sort(bases[rows] + (packed >> 32))
        ends = np.sort(bases[rows] + (packed & 0xFFFFFFFF))
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = np.append(starts[:1], starts[gaps + 1])
        ends = np.append(ends[gaps], ends[-1:])
        rows = np.searchsorted(bases, starts, "right") - 1
        edges = np.column_stack([starts - rows, ends - rows]).ravel()
        keep_mask = np.repeat(
            np.arange(len(edges) + 1) % 2 == 0,
            np.diff(edges, prepend=0, append=len(data)),
        )
        n_bytes = np.diff(offsets)
        n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - bases[rows], ends - bases[rows]], ["start", "end"]
        )
        spans = pa.ListArray.from_arrays(np.searchsorted(starts, bases), spans)
        yield [
            batch["doc_id"],
            n_bytes,
            n_removed,
            spans,
            binary_array(data[keep_mask], lengths_to_offsets(n_bytes - n_removed)),
        ]


def remove_byte_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the ``doc_id, start, end`` byte ranges from each text; return ``doc_id, n_bytes, n_removed, spans, kept``."""
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    ranges_by_doc = ranges.groupBy("doc_id").agg(collect_list(packed).alias("ranges"))
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts.join(ranges_by_doc, "doc_id", "left"), _remove_ranges_from_batches, schema
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, batches: int = 4
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id, n_bytes, n_removed``, the maximal removed ``spans`` and the ``kept``
    bytes. ``kept`` is binary because a span boundary can split a multi-byte character. Substrings never cross
    documents, and those repeated only within one document are retained. Null and empty texts count as zero bytes,
    and irregular rows are handled as described in the package documentation.

    Documents are added to a temporary index in ``batches`` of ascending ids; the batch count does not affect the
    result. The last batch is matched but not indexed, since no later batch needs its level.
    """
    spark = docs.sparkSession
    texts = document_texts(docs)
    quantiles = lit([batch / batches for batch in range(1, batches + 1)])
    bounds = sorted(
        set((texts.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])[:-1])
    )
    index = SuffixIndex(
        spark, new_scratch_path(spark, "suffix-index"), plan_layout(texts, length)
    )
    ranges, remaining = [], texts
    for bound in bounds:
        ranges.append(
            index.add(f"to {bound}", remaining.filter(col("doc_id") <= bound))
        )
        remaining = texts.filter(col("doc_id") > bound)
    ranges.append(index.match(remaining))
    index.free_levels()
    return remove_byte_ranges(texts, union_all(ranges))
