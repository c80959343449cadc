"""Pack documents into training sequences using best-fit decreasing bin packing (Ding et al., 2024)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from bankloom.llm.arrays import binary_array, lengths_to_offsets, ranges
from bankloom.llm.corpus import (
    corpus_size,
    document_texts,
    freeing_shuffles,
    prepare_workers,
)
from bankloom.llm.tokens import Vocabulary
from bankloom.sources.folders import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


class OpenWindows:
    """Partially filled context windows, indexed by a segment tree with one leaf per amount of free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, window: int, free_space: int) -> None:
        self._windows[free_space].append(window)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return ``(window, free_space)``, or None if no window fits it."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        window = self._windows[free_space].pop()
        self._update(free_space)
        return window, free_space

    def _update(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        tree[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based window and offset. Lengths must be 1 to ``capacity``; ties keep input order."""
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows, n_windows = OpenWindows(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        window, free_space = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[index], offsets[index] = window, capacity - free_space
        if free_space > length:
            open_windows.put(window, free_space - length)
    return windows, offsets


def _chunk_token_ids(
    doc_ids: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    end_id: int,
    id_bytes: int,
) -> list:
    ids = np.insert(ids.astype(f"<u{id_bytes}", copy=False), offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    n_chunks = -(-doc_tokens // capacity)
    starts = ranges(0, n_chunks) * capacity
    totals = np.repeat(doc_tokens, n_chunks)
    lengths = np.minimum(totals - starts, capacity)
    return [
        np.repeat(doc_ids, n_chunks),
        starts,
        lengths,
        binary_array(ids, lengths_to_offsets(lengths)),
        totals,
    ]


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id, start, length, ids, doc_tokens``, where ``ids`` holds little-endian unsigned integers of
    ``id_bytes`` bytes each. A document that fits in one window is never split, and null or empty text yields the
    single token ``end_id``. See the package docstring for how irregular rows are handled.
    """
    chunk_fn = partial(
        _chunk_token_ids, capacity=capacity, end_id=end_id, id_bytes=id_bytes
    )
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return vocabulary.map_ids(document_texts(docs), chunk_fn, schema)


def count_packing_groups(
    docs: DataFrame, docs_per_group: int = 8192, bytes_per_group: int = 16 << 20
) -> int:
    """Return a group count at which each group fits in one task but has enough short chunks to pack densely."""
    n_docs, n_bytes = corpus_size(docs)
    return max(n_docs // docs_per_group, n_bytes // bytes_per_group) + 1


def assign_chunks_to_sequences(
    chunks: DataFrame, groups: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, start, length``, preserving any other columns.

    Chunks are hash-partitioned into ``groups`` to avoid skew from a single source or long document, and each
    group is packed independently. Sequence ids are consecutive and start at 0. The result is deterministic
    regardless of how the input is partitioned.
    """
    spark = chunks.sparkSession
    prepare_workers(spark)
    bucketed = chunks.withColumn("__group", pmod(xxhash64("doc_id", "start"), groups))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        windows, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.append_column("__window", pa.array(windows)).append_column(
            "offset", pa.array(offsets)
        )

    schema = StructType(
        [
            *bucketed.schema,
            StructField("__window", LongType()),
            StructField("offset", LongType()),
        ]
    )
    with freeing_shuffles(spark):
        packed = materialize(
            bucketed.groupBy("__group").applyInArrow(pack_group, schema),
            compression="zstd",
        )
    group_sizes = packed.groupBy("__group").agg((F.max("__window") + 1).alias("size"))
    # An unpartitioned window is safe here because there is only one row per group.
    first_sequence_id = F.sum("size").over(Window.orderBy("__group")) - col("size")
    group_offsets = materialize(
        group_sizes.select("__group", first_sequence_id.alias("__first"))
    )
    sequence_id = (col("__first") + col("__window")).alias("sequence_id")
    return packed.join(group_offsets, "__group").select(
        *chunks.columns, sequence_id, "offset"
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_bytes: int = 4,
) -> DataFrame:
    """Split documents into token id chunks with ``chunk_documents`` and pack with ``assign_chunks_to_sequences``."""
    chunks = chunk_documents(docs, vocabulary, capacity, end_id, id_bytes)
    return assign_chunks_to_sequences(chunks, count_packing_groups(docs), capacity)
