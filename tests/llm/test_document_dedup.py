"""Tests for exact and SimHash deduplication against brute-force pairwise comparison."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bankloom.llm.exact_dedup import find_exact_duplicates, without_white_space
from bankloom.llm.simhash import (
    choose_segment_count,
    find_near_duplicates,
    group_fingerprints,
    hamming_balls,
)
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("hash_bytes", [16, 1], ids=["full hash", "colliding hash"])
def test_exact_dedup_keeps_longest_text_and_handles_hash_collisions(
    odd_corpus, hash_bytes
):
    whitespace_variants = [
        "a b",
        "ab",
        "a\tb",
        "a\v\fb\r\n",
        "a\u00a0b",
        "A b",
        "é ",
        " é",
    ]
    docs, texts = odd_corpus(
        [*whitespace_variants, *map(str, range(300)), *["copy"] * 150]
    )
    groups = {}
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups.setdefault(b"".join(texts[doc_id].encode().split()), []).append(doc_id)
    expected = [
        (n, ids[0], len(ids), n == ids[0], sha256(key).hexdigest())
        for key, ids in groups.items()
        for n in ids
    ]
    assert_same_rows(
        find_exact_duplicates(docs, without_white_space, True, hash_bytes).collect(),
        expected,
    )


def test_exact_dedup_keeps_smallest_id_by_default(documents):
    groups = find_exact_duplicates(documents([(7, "a"), (3, "a"), (5, "a ")]))
    assert sorted(groups.select("doc_id", "keep_id").collect()) == [
        (3, 3),
        (5, 5),
        (7, 3),
    ]


def fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_counts = [
        int(((np.array(hashes, np.uint64) >> bit) & 1).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def compute_expected_components(
    hashes: dict[int, int], max_distance: int = 4
) -> list[tuple]:
    labels = {}
    for root in sorted(hashes):
        queue = [] if root in labels else [root]
        for doc_id in queue:
            nearby = [
                n
                for n in hashes
                if n not in labels
                and (hashes[n] ^ hashes[doc_id]).bit_count() <= max_distance
            ]
            labels |= dict.fromkeys(nearby, root)
            queue += nearby
    return [
        (doc_id, bits - (bits >> 63 << 64), labels[doc_id])
        for doc_id, bits in hashes.items()
    ]


def test_near_duplicate_components_match_brute_force(odd_corpus):
    rng = Random(1)
    words = [f"w{rng.randrange(500)}" for _ in range(300)]
    edited = [
        " ".join(word if rng.random() > 0.004 else "other" for word in words)
        for _ in range(60)
    ]
    docs, texts = odd_corpus(
        [
            *edited,
            "a b c",
            "A\tB  C ",
            "É",
            "é",
            "a b c d",
            "a b c d e",
            "a a a a a a a b",
        ]
    )
    expected = compute_expected_components(
        {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(find_near_duplicates(docs).collect(), expected)


@pytest.mark.parametrize("segments", [2, 3])
def test_grouping_handles_transitive_matches_and_skewed_keys(spark, segments):
    rng, hashes = Random(2), []
    for _ in range(30):
        hashes.append(rng.getrandbits(64))
        for _ in range(6):
            hashes.append(
                hashes[-1]
                ^ sum(
                    1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
                )
            )
    hashes += [
        2**63 + sum(1 << bit for bit in rng.sample(range(42), 4)) for _ in range(150)
    ]
    rng.shuffle(hashes)
    expected = compute_expected_components(dict(enumerate(hashes)))
    df = spark.createDataFrame(
        [row[:2] for row in expected], "doc_id long, fingerprint long"
    )
    assert_same_rows(
        group_fingerprints(df, segments=segments, page_size=16).collect(), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(0, 3), (3, 2), (4, 2), (4, 3), (4, 5), (7, 4)]
)
def test_hamming_balls_cover_fingerprints_at_max_distance(max_distance, segments):
    rng = Random(3)
    balls = [
        (mask, {flip % 2**64 for flip in flips})
        for mask, flips in hamming_balls(max_distance, segments)
    ]
    for _ in range(3000):
        difference = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(difference & mask in flips for mask, flips in balls)


def test_segment_count_decreases_as_corpus_grows():
    assert [
        choose_segment_count(count, 4) for count in (0, 10**6, 10**8, 10**9, 10**11)
    ] == [3, 3, 3, 2, 2]
    assert choose_segment_count(10**6, 0) == 1
