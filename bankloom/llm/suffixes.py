"""Task-level operations on one shard of a sparse suffix array.

Every substring of the match length has an *anchor*: the position of its minimizer, the n-gram with the smallest hash.
Equal substrings have their anchor at the same offset, so only the suffixes that start at anchors need to be indexed
(Grabowski and Raniszewski, 2015), about one in twenty. Each suffix stores the bytes of the substrings anchored at it,
so matching compares bytes rather than hashes and never rereads the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from bankloom.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    flatten_to_bytes,
    mix64,
    ranges,
    find_runs,
    sliding_window_argmin,
)

# Suffix kinds. SAMPLED starts at an anchor. DENSE is a single substring whose anchor is too frequent to partition by.
# COPY is a known duplicate from an earlier document and ECHO a repeat within the same document; both have their bytes
# zeroed. For an ECHO and the suffix it repeats, ``origin`` is the start of the latter's first substring; otherwise -1.
SAMPLED, DENSE, COPY, ECHO = range(4)
POINTER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("anchor", "<i4"),
        ("origin", "<i4"),
        ("left", "u1"),
        ("right", "u1"),
        ("kind", "u1"),
    ]
)

_STEP_BYTES = 1 << 16
_MIN_ID_SENTINEL = np.iinfo(np.int64).min


def _hash_rows(rows: np.ndarray, chunk_size: int = 4096) -> np.ndarray:
    padded = np.zeros((chunk_size, -(-rows.shape[1] // 8) * 8), np.uint8)
    hashes = np.empty(len(rows), np.uint64)
    multipliers = mix64(np.arange(1, padded.shape[1] // 8 + 1, dtype=np.uint64)) | 1
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size]
        padded[: len(chunk), : rows.shape[1]] = chunk
        words = padded[: len(chunk)].view(np.uint64)
        hashes[start : start + chunk_size] = (words ^ (words >> 32)) @ multipliers
    return mix64(hashes)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}")[:, 0]


class Suffixes(NamedTuple):
    """Suffixes and their zero-padded text: ``left`` bytes before the anchor and ``right`` bytes starting at it."""

    text: np.ndarray
    pointers: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable[Suffixes]) -> Suffixes:
        text, pointers = zip(*chunks)
        return cls(
            np.concatenate(text),
            np.concatenate([chunk.view(np.uint8) for chunk in pointers]).view(
                POINTER_DTYPE
            ),
        )

    @classmethod
    def unpack(cls, block: pa.Buffer) -> Suffixes:
        count, width = np.frombuffer(block, "<i8", 2).tolist()
        raw = pa.decompress(
            block[16:], count * (width + POINTER_DTYPE.itemsize), "zstd", asbytes=True
        )
        raw = np.frombuffer(raw, np.uint8)
        pointers = (
            raw[count * width :]
            .reshape(POINTER_DTYPE.itemsize, count)
            .T.ravel()
            .view(POINTER_DTYPE)
        )
        return cls(raw[: count * width].reshape(count, width), pointers)

    def pack(self) -> bytes:
        """Serialize to one compressed block to shuffle and store. Pointers are byte-transposed to compress better."""
        byte_planes = self.pointers.view(np.uint8).reshape(-1, POINTER_DTYPE.itemsize).T
        payload = pa.compress(
            self.text.tobytes() + byte_planes.tobytes(), "zstd", asbytes=True
        )
        return np.array(self.text.shape, "<i8").tobytes() + payload

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(self.text.take(rows, axis=0), self.pointers.take(rows))

    def identical_runs(self) -> tuple[np.ndarray, np.ndarray]:
        return find_runs(
            _as_byte_strings(self.text), self.pointers["left"], self.pointers["right"]
        )


def _min_per_run(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return np.repeat(np.minimum.reduceat(values, starts), lengths)


@dataclass(frozen=True)
class SuffixLayout:
    """Defines how suffixes are sampled and partitioned into ``shards``. ``crowded`` holds the hashes of hot anchors."""

    length: int
    shards: int
    crowded: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if not 4 <= self.length <= 255:
            raise ValueError("The match length must be from 4 to 255 bytes")

    @property
    def gram(self) -> int:
        return min(12, self.length // 4)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its substring, which is also the anchor's column in ``Suffixes.text``."""
        return self.length - self.gram

    def sample(self, doc_ids: np.ndarray, texts: pa.Array) -> Iterator[Suffixes]:
        """Yield the suffixes of whole texts in chunks. Each ``length``-byte substring belongs to exactly one suffix."""
        data, offsets = flatten_to_bytes(texts)
        padded = np.pad(data, (self.reach, self.length))
        columns = np.arange(-self.reach, self.length)
        extents = np.arange(self.length + 1)[:, None]
        left_masks = (columns >= -extents).view(np.uint8)
        right_masks = (columns < extents).view(np.uint8)
        hot_hashes = np.sort(np.array(self.crowded, np.int64))
        for base in range(0, len(data), _STEP_BYTES):
            doc_starts = (offsets[:-1] - base).clip(0, _STEP_BYTES)
            starts = ranges(
                doc_starts,
                (
                    (offsets[1:] - self.length + 1 - base).clip(0, _STEP_BYTES)
                    - doc_starts
                ).clip(0),
            )
            if not len(starts):
                continue
            words = sliding_uint64(data[base : base + _STEP_BYTES + self.length + 8])
            hashes = self._hash_grams(words, np.roll(words, -8))
            anchors = sliding_window_argmin(hashes, self.reach + 1)[starts]
            run_starts, counts = find_runs(anchors)
            anchors = anchors[run_starts]
            starts = starts[run_starts]
            kinds = SAMPLED
            if len(hot_hashes):
                keys = hashes[anchors].view(np.int64)
                is_hot = (
                    hot_hashes.take(np.searchsorted(hot_hashes, keys), mode="clip")
                    == keys
                )
                repeats = np.where(is_hot, counts, 1)
                starts = ranges(starts, repeats)
                is_dense = np.repeat(is_hot, repeats)
                anchors = np.where(is_dense, starts, np.repeat(anchors, repeats))
                counts = np.where(is_dense, 1, np.repeat(counts, repeats))
                kinds = np.where(is_dense, DENSE, SAMPLED)
            rows = np.searchsorted(offsets, base + starts, "right") - 1
            pointers = np.zeros(len(starts), POINTER_DTYPE)
            pointers["doc_id"], pointers["anchor"], pointers["kind"] = (
                doc_ids[rows],
                base + anchors - offsets[rows],
                kinds,
            )
            pointers["origin"] = -1
            pointers["left"], pointers["right"] = (
                anchors - starts,
                starts + counts - 1 + self.length - anchors,
            )
            text = sliding_window_view(padded, len(columns))[base + anchors]
            text *= left_masks.take(pointers["left"], axis=0) & right_masks.take(
                pointers["right"], axis=0
            )
            yield Suffixes(text, pointers)

    def anchor_hashes(self, suffixes: Suffixes) -> np.ndarray:
        grams = np.zeros((len(suffixes.text), 16), np.uint8)
        grams[:, : self.gram] = suffixes.text[:, self.reach : self.reach + self.gram]
        return self._hash_grams(*grams.view("<u8").T)

    def _hash_grams(self, low_words: np.ndarray, high_words: np.ndarray) -> np.ndarray:
        """Hash the first ``gram`` bytes of each 16-byte value, given as two little-endian 64-bit words."""
        low_mask, high_mask = (
            (1 << 8 * size) - 1 for size in (min(self.gram, 8), max(self.gram - 8, 0))
        )
        return mix64(
            (low_words & low_mask) + ((high_words & high_mask) + 1) * ODD_MULTIPLIER
        )

    def settle_repeats(self, suffixes: Suffixes) -> None:
        """Mark all but the first of identical suffixes as COPY or ECHO in place, so they need not share a shard."""
        hashes = _hash_rows(suffixes.text)
        pointers = suffixes.pointers
        order = np.argsort(hashes)
        lengths = find_runs(hashes[order])[1]
        rows = order[np.repeat(lengths > 1, lengths)]
        rows = rows[
            np.lexsort(
                (pointers["anchor"][rows], pointers["doc_id"][rows], hashes[rows])
            )
        ]
        starts, lengths = suffixes.take(rows).identical_runs()
        originals = np.repeat(rows[starts], lengths)
        rows, originals = rows[rows != originals], originals[rows != originals]
        is_same_doc = pointers["doc_id"][rows] == pointers["doc_id"][originals]
        pointers["kind"][rows] = np.where(is_same_doc, ECHO, COPY)
        suffixes.text[rows] = 0
        rows = rows[is_same_doc]
        originals = originals[is_same_doc]
        pointers["origin"][rows] = pointers["origin"][originals] = (
            pointers["anchor"][originals] - pointers["left"][originals]
        )

    def shard_of(self, suffixes: Suffixes) -> np.ndarray:
        """Return each suffix's shard, co-locating equal substrings.

        COPY and ECHO suffixes can go to any shard, so they are partitioned by position to keep neighbours together.
        """
        pointers = suffixes.pointers
        keys = self.anchor_hashes(suffixes)
        dense_rows = np.flatnonzero(pointers["kind"] == DENSE)
        keys[dense_rows] = _hash_rows(suffixes.text[dense_rows])
        position_keys = pointers["doc_id"].astype(np.uint64) * ODD_MULTIPLIER + (
            pointers["anchor"] >> 10
        ).astype(np.uint64)
        return (
            mix64(np.where(pointers["kind"] >= COPY, position_keys, keys)) % self.shards
        ).astype(np.int64)

    def sorted(self, chunks: Iterable[Suffixes]) -> Suffixes:
        """Return all suffixes in lexicographic order. The sort is a linear merge if each chunk is already sorted."""
        suffixes = Suffixes.joined(chunks)
        return suffixes.take(self._order(suffixes))

    def _order(self, suffixes: Suffixes) -> np.ndarray:
        return np.argsort(
            _as_byte_strings(suffixes.text[:, self.reach :]), kind="stable"
        )

    def merge(self, levels: Iterable[Suffixes]) -> Suffixes:
        """Merge suffix arrays, given oldest first, dropping duplicates that cannot add matches for a later batch."""
        merged = self.sorted(
            level.take(np.flatnonzero(level.pointers["kind"] < COPY))
            for level in levels
        )
        return merged.take(merged.identical_runs()[0])

    def scan(self, batch: Suffixes, levels: list[Suffixes]) -> list[np.ndarray]:
        """Return ``doc_id, origin, start, end`` for the batch's substrings that occur in a level or under a smaller id.

        The batch is sorted if necessary and merged with the levels, which makes matching suffixes adjacent.
        """
        suffixes = Suffixes.joined([*levels, batch])
        order = self._order(suffixes)
        order = order[suffixes.pointers["kind"][order] < COPY]
        is_new = order >= len(suffixes.text) - len(batch.text)
        suffixes = suffixes.take(order)
        ranks = np.where(is_new, suffixes.pointers["doc_id"], _MIN_ID_SENTINEL)

        is_duplicate = ranks > _min_per_run(ranks, *suffixes.identical_runs())
        candidates = self._may_overlap(suffixes, ~is_duplicate, is_new)
        matches = np.concatenate(
            [
                batch.pointers.compress(batch.pointers["kind"] == COPY),
                suffixes.pointers.compress(is_duplicate),
                self._shared_parts(suffixes.take(candidates), ranks[candidates]),
            ]
        )
        anchors = matches["anchor"]
        return [
            matches["doc_id"].copy(),
            matches["origin"].copy(),
            anchors - matches["left"],
            anchors + matches["right"],
        ]

    def _may_overlap(
        self, suffixes: Suffixes, is_unmatched: np.ndarray, is_new: np.ndarray
    ) -> np.ndarray:
        """Return the unmatched rows that may share a substring with another row, where at least one of the two is new.

        A shared substring either has at least ``lookbehind`` bytes before the anchor, or at least ``lookahead`` bytes
        starting at it, in which case both suffixes fall in one run of adjacent rows with a common prefix that long.
        """
        text, pointers = suffixes
        lookbehind = min(16, self.reach // 2)
        lookahead = self.length - lookbehind + 1
        starts, lengths = find_runs(
            _as_byte_strings(text[:, self.reach : self.reach + lookahead])
        )
        forward_rows = np.flatnonzero(
            is_unmatched
            & (pointers["right"] >= lookahead)
            & np.repeat(lengths > 1, lengths)
        )
        backward_rows = np.flatnonzero(is_unmatched & (pointers["left"] >= lookbehind))
        candidates = []
        for rows, keys in (
            (forward_rows, np.searchsorted(starts, forward_rows, "right")),
            (
                backward_rows,
                _hash_rows(
                    text[
                        backward_rows, self.reach - lookbehind : self.reach + self.gram
                    ]
                ),
            ),
        ):
            _, groups, sizes = np.unique(keys, return_inverse=True, return_counts=True)
            candidates.append(
                rows[((sizes > 1) & (np.bincount(groups, is_new[rows]) > 0))[groups]]
            )
        return np.union1d(*candidates)

    def _shared_parts(self, suffixes: Suffixes, ranks: np.ndarray) -> np.ndarray:
        """Return pointers narrowed to the substrings that also occur in an earlier (lower-ranked) suffix.

        The substrings of one suffix all overlap at its anchor, so they form a single range.
        """
        text, pointers = suffixes
        matches = pointers.copy()
        matches["right"] = 0
        for left in range(self.reach + 1):
            rows = np.flatnonzero(
                (pointers["left"] >= left) & (pointers["right"] >= self.length - left)
            )
            substrings = _as_byte_strings(
                text[rows, self.reach - left : self.reach - left + self.length]
            )
            order = np.argsort(substrings, kind="stable")
            rows = rows[order]
            rows = rows[
                ranks[rows] > _min_per_run(ranks[rows], *find_runs(substrings[order]))
            ]
            matches["left"][rows] = left
            matches["right"][rows] = np.maximum(
                matches["right"][rows], self.length - left
            )
        return matches.compress(matches["right"] > 0)
