"""Tests for winnowing-based decontamination against a brute-force scan of every window."""

from __future__ import annotations

import re
from random import Random

import pytest

from bankloom.llm.decontamination import find_benchmark_overlap
from tests.comparison import assert_same_rows


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_overlap(texts: dict[int, str], items: list[tuple]) -> list[tuple]:
    windows, rows = {}, []
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if item_id is not None
    ):
        for start in range(max(len(words) - 12, bool(words))):
            windows.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, words in (
        (doc_id, tokenize_words(text)) for doc_id, text in texts.items()
    ):
        mask, matched_ids = bytearray(len(words)), set()
        for width in set(map(len, windows)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in windows:
                    mask[start : start + width] = b"\1" * width
                    matched_ids |= windows[words[start : start + width]]
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        n_hit = sum(mask)
        rows.append(
            (
                doc_id,
                len(words),
                n_hit,
                spans,
                sorted(matched_ids),
                n_hit > 0 and 20 * n_hit >= len(words),
            )
        )
    return rows


@pytest.mark.parametrize("vocabulary", [2, 400], ids=["many ties", "few ties"])
def test_overlap_matches_brute_force(spark, odd_corpus, vocabulary):
    rng = Random(vocabulary)

    def random_words(count):
        return [f"Wé{rng.randrange(vocabulary)}" for _ in range(count)]

    passages = [random_words(rng.randrange(13, 40)) for _ in range(12)]
    # The two long words (item 22 and the last boundary text) collide: they differ only in the middle, which
    # the word hash ignores.
    short_items = [
        (20, "short item"),
        (20, "Same id, other text"),
        (21, "short ITEM"),
        (22, "aaaaaaaaaXaaaaaaaaa"),
    ]
    edge_case_items = [
        (23, " ".join("abcdefghijk")),
        (24, None),
        (25, "?!"),
        (None, "x"),
    ]
    items = [*enumerate(map(" ".join, passages)), *short_items, *edge_case_items]
    overlapping_texts = [
        rng.choice([" ", ",\n", "_"]).join(
            random_words(rng.randrange(30)) + words[size % 4 :][:size] + random_words(9)
        )
        for words in passages
        for size in (12, 13, 14, 30)
    ]
    boundary_texts = [
        "x " * 38 + "short item",
        "x " * 39 + "short-item",
        "short",
        "item",
        "aaaaaaaaaYaaaaaaaaa",
    ]
    docs, texts = odd_corpus(
        [
            *overlapping_texts,
            *boundary_texts,
            "same id other text a b c d e f g h i j k",
        ]
    )
    result = find_benchmark_overlap(
        docs, spark.createDataFrame(items, "item_id long, text string")
    )
    assert_same_rows(result.collect(), compute_expected_overlap(texts, items))


def test_empty_benchmark_flags_no_documents(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    result = find_benchmark_overlap(documents([(1, "two words")]), benchmark)
    assert result.collect() == [(1, 2, 0, [], [], False)]


def test_instruction_shared_by_all_items_does_not_cause_join_explosion(
    spark, documents
):
    # A naive join would produce 48 windows x 2,000 items x 1,000 occurrences.
    instruction = " ".join(f"step{n}" for n in range(60))
    items = [(n, f"{instruction} question {n}") for n in range(2000)]
    texts = {
        1: f"{instruction} and " * 1000,
        2: " ".join(items[7][1].split()[-13:]),
        3: "nothing of it",
    }
    result = find_benchmark_overlap(
        documents(texts.items()),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert_same_rows(result.collect(), compute_expected_overlap(texts, items))


def test_supports_string_item_ids(spark, documents):
    items = [
        ("quiz/10", "red green blue"),
        ("quiz/2", "green blue"),
        ("quiz/2", "one two"),
        (None, "other"),
    ]
    docs = documents(enumerate(["Red, green, blue!", "one two three", "other words"]))
    result = find_benchmark_overlap(
        docs, spark.createDataFrame(items, "item_id string, text string")
    )
    expected = [(0, 3, ["quiz/10", "quiz/2"]), (1, 2, ["quiz/2"]), (2, 0, [])]
    assert sorted(result.select("doc_id", "n_hit", "item_ids").collect()) == expected
