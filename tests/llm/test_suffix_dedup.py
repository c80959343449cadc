"""Tests for suffix-array deduplication against a brute-force set of all previously seen substrings."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from random import Random
from re import finditer

import numpy as np
import pyarrow as pa
import pytest

from bankloom.llm import suffix_dedup
from bankloom.llm.corpus import document_texts
from bankloom.llm.suffix_dedup import (
    SuffixIndex,
    remove_byte_ranges,
    plan_layout,
    remove_repeated_passages,
)
from bankloom.llm.suffixes import ECHO, Suffixes, SuffixLayout
from bankloom.operators.columns import union_all
from tests.comparison import assert_same_rows


def mark_duplicate_bytes(texts: dict[int, str], length: int) -> dict[int, bytearray]:
    """Return a mask per document of the bytes covered by a ``length``-byte substring of an earlier document."""
    seen, masks = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        windows, masks[doc_id] = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                masks[doc_id][i : i + length] = b"\1" * length
        seen.update(windows)
    return masks


def compute_expected_rows(texts: dict[int, str], length: int = 50) -> list[tuple]:
    rows = []
    for doc_id, mask in mark_duplicate_bytes(texts, length).items():
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(texts[doc_id].encode(), mask)
            if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                [match.span() for match in finditer(b"\1+", mask)],
                kept_bytes,
            )
        )
    return rows


def generate_overlapping_texts(
    seed: int, count: int, alphabet: str = "abcdefgh é\0"
) -> list[str]:
    """Generate texts that mix random strings, single-character runs and substrings of earlier texts."""
    rng, texts = Random(seed), [""]
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            filler = "".join(rng.choices(alphabet, k=rng.randrange(90)))
            parts += [
                filler,
                rng.choice(
                    [
                        source[start : start + rng.randrange(130)],
                        "=" * rng.randrange(70),
                    ]
                ),
            ]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("is_crowded", [False, True])
@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(4, "abcdefghijkl"), (13, "a\0"), (50, "ab é\0"), (70, "ab")],
)
def test_sharded_scan_and_merge_finds_all_duplicate_bytes(length, alphabet, is_crowded):
    texts, layout = generate_overlapping_texts(length, 119, alphabet), SuffixLayout(
        length, shards=3
    )

    def sample_suffixes(ids):
        return Suffixes.joined(layout.sample(ids, pa.array(texts).take(ids)))

    if is_crowded:
        layout = replace(
            layout,
            crowded=layout.anchor_hashes(sample_suffixes(np.arange(120))).view(
                np.int64
            )[::3],
        )
    masks = {doc_id: bytearray(len(text.encode())) for doc_id, text in enumerate(texts)}
    levels = [[], [], []]
    for ids in np.split(np.arange(120), 3):
        suffixes = sample_suffixes(ids)
        for shard in range(3):
            batch = layout.sorted(
                [suffixes.take(np.flatnonzero(layout.shard_of(suffixes) == shard))]
            )
            for doc_id, _, start, end in zip(*layout.scan(batch, levels[shard])):
                masks[doc_id][start:end] = b"\1" * (end - start)
            levels[shard] = [
                layout.merge(
                    [*levels[shard], Suffixes.unpack(pa.py_buffer(batch.pack()))]
                )
            ]
    assert masks == mark_duplicate_bytes(dict(enumerate(texts)), length)


@pytest.mark.parametrize("size", range(200, 207))
def test_echo_pointer_inherits_only_matches_of_its_source_suffix(monkeypatch, size):
    # A step boundary that falls among one anchor's substrings produces two suffixes with that anchor.
    monkeypatch.setattr("bankloom.llm.suffixes._STEP_BYTES", 37)
    texts = [("period " * 40)[:size]] * 2
    layout = SuffixLayout(50, shards=1)
    level, batch = (
        Suffixes.joined(layout.sample(np.array([n]), pa.array([texts[n]])))
        for n in range(2)
    )
    layout.settle_repeats(batch)
    _, origins, starts, ends = layout.scan(batch, [level])
    echo_pointers = batch.pointers[batch.pointers["kind"] == ECHO]
    assert len(echo_pointers) > 9
    for pointer in echo_pointers:
        assert (ends - starts)[origins == pointer["origin"]].tolist() == [
            pointer["left"] + pointer["right"]
        ]


def test_passage_removal_matches_brute_force(odd_corpus):
    passage = "".join(Random(1).choices("ABCDEFGH", k=50))
    cases = [
        passage,
        passage[:49],
        passage[1:] + "!",
        passage[:25],
        passage[25:],
        passage * 3,
        "z" * 70_000,
        "z" * 200,
    ]
    docs, texts = odd_corpus(
        [
            *cases,
            *generate_overlapping_texts(2, 80),
            *[f"{n} {passage}" for n in range(40)],
        ]
    )
    assert_same_rows(
        remove_repeated_passages(docs).collect(),
        compute_expected_rows(dict(sorted(texts.items()))),
    )


def test_reopened_index_deduplicates_new_batches_and_compacts_same_size_levels(
    spark, monkeypatch, documents, tmp_path
):
    monkeypatch.setattr(suffix_dedup, "FAN_OUT", 2)
    # Later batches have smaller ids here, but the occurrence in the earlier batch must still be the one kept.
    texts = dict(
        zip(
            [n + offset for offset in range(40, -1, -10) for n in range(10)],
            generate_overlapping_texts(3, 49),
        )
    )
    ranges, sizes = [], []
    for batch in range(5):
        if batch % 3 == 0:
            index = SuffixIndex(
                spark, str(tmp_path), SuffixLayout(50, shards=3) if batch == 0 else None
            )
        ranges.append(
            index.add(
                f"day {batch}",
                documents(list(texts.items())[10 * batch : 10 * batch + 10]),
            )
        )
        sizes.append([size for size, _ in index.levels])
    ranges[1] = index.add("day 1", documents([]))
    assert sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]] and len(index.levels) == 2
    assert (
        len(list(Path(tmp_path, "levels").iterdir())) == 4
    ), "the two levels of the first run must be left alone"
    plan = (
        index._scan(index._by_shard(documents([])))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Exchange") == 2 and "ENSURE_REQUIREMENTS" not in plan
    ), "only the batch's two passes may shuffle"
    deduplicated = remove_byte_ranges(
        document_texts(documents(texts.items())), union_all(ranges)
    )
    assert_same_rows(deduplicated.collect(), compute_expected_rows(texts))


def test_phrase_shared_by_all_documents_does_not_skew_shards(documents):
    rng = Random(4)
    phrase = " all rights reserved by the site owner "
    texts = [
        rng.randbytes(8).hex() + phrase + rng.randbytes(8).hex() for _ in range(900)
    ]
    planned = plan_layout(
        document_texts(documents(enumerate(texts))), crowded_from=30, sample_one_in=3
    )

    def max_shard_fraction(layout):
        shards = layout.shard_of(
            Suffixes.joined(layout.sample(np.arange(900), pa.array(texts)))
        )
        return np.bincount(shards).max() / len(shards)

    assert (
        max_shard_fraction(replace(planned, shards=50))
        < 0.04
        < 0.2
        < max_shard_fraction(SuffixLayout(50, shards=50))
    )


def test_index_recovers_from_interrupted_state_write(
    spark, monkeypatch, documents, tmp_path
):
    texts = dict.fromkeys([1, 2], "".join(Random(5).choices("ABCDEFGH", k=80)))
    docs = documents(texts.items())
    layout = SuffixLayout(50, shards=1)
    interrupted_index = SuffixIndex(spark, str(tmp_path), layout)

    def fail_mid_write(name, content, write=interrupted_index._states.write_bytes):
        write(name, content[:9])
        raise InterruptedError

    monkeypatch.setattr(interrupted_index._states, "write_bytes", fail_mid_write)
    with pytest.raises(InterruptedError):
        interrupted_index.add("day 1", docs)
    ranges = SuffixIndex(spark, str(tmp_path), layout).add("day 1", docs)
    assert_same_rows(
        remove_byte_ranges(document_texts(docs), ranges).collect(),
        compute_expected_rows(texts),
    )
