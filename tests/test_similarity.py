"""Test the similarity joins against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from bankloom.entities import CUSTOMERS
from bankloom.operators.columns import literal_values
from bankloom.operators.similarity import (
    candidate_pairs,
    edit_distance_join,
    trigrams_by_frequency,
)
from bankloom.plans.bank import BankDataset
from bankloom.plans.monitoring.screening import find_near_duplicates
from tests.comparison import assert_same_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    rng = Random(1)
    left, right = (
        {"".join(rng.choices("abé\N{BANK}", k=rng.randrange(9))) for _ in range(250)}
        for _ in "lr"
    )
    all_pairs = [(a, b, edit_distance(a, b)) for a in left for b in right]
    dfs = literal_values(spark, "a", left), literal_values(spark, "b", right)
    joined_df = edit_distance_join(*dfs, "a", "b", max_distance)
    assert_same_rows(
        joined_df.collect(), [pair for pair in all_pairs if pair[2] <= max_distance]
    )


def assert_finds_near_duplicates(customers_df) -> None:
    complete_rows = customers_df.dropna(subset=["name", "address"]).collect()
    texts = {
        row.customer_id: f"{row.name} {row.address}".lower() for row in complete_rows
    }
    trigrams = {
        key: {text[i : i + 3] for i in range(len(text) - 2)}
        for key, text in texts.items()
    }
    jaccard = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(texts), 2)
    }
    expected = {
        pair: similarity for pair, similarity in jaccard.items() if similarity >= 0.7
    }
    rows = find_near_duplicates(customers_df).collect()
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(rows) == len(actual) > 0
    assert actual == expected


def test_finds_near_duplicates_with_typos_exact_duplicates_and_short_texts(spark):
    rng = Random(2)
    customers = [
        ("A", "1"),
        ("a", "1"),
        ("A", "1"),
        ("Al", "1 x"),
        ("Al", "1 xy"),
        (None, "1 x"),
        ("Al", None),
    ]
    for _ in range(80):
        name, address = (
            "".join(rng.choices("abcdefghijklé", k=length)) for length in (12, 20)
        )
        typo_index = rng.randrange(20)
        customers += [
            (name, address),
            (name, f"{address[:typo_index]}?{address[typo_index + 2:]}"),
        ] * rng.choice([1, 1, 2])
    rows = [(f"C-{i}", *customer) for i, customer in enumerate(customers)]
    assert_finds_near_duplicates(
        spark.createDataFrame(rows, "customer_id string, name string, address string")
    )


def test_finds_near_duplicates_in_sample_dataset(spark, sample_dir):
    assert_finds_near_duplicates(BankDataset(spark, sample_dir).stored(CUSTOMERS))


def test_shared_address_does_not_inflate_candidate_pairs(spark):
    rng = Random(3)
    texts = [
        (
            n,
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14))
            + " 1 harbour road",
        )
        for n in range(4000)
    ]
    trigrams_df = trigrams_by_frequency(
        spark.createDataFrame(texts, "id long, text string")
    )
    assert candidate_pairs(trigrams_df, 0.7).count() < len(texts) * 2


def test_texts_without_rare_trigrams_produce_few_false_positive_candidates(spark):
    rng = Random(4)
    texts = ["".join(rng.choices("abcdef", k=35)) for _ in range(2000)]
    texts.append(f"{texts[0]}a")
    trigrams_df = trigrams_by_frequency(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    )
    candidates = candidate_pairs(trigrams_df, 0.7).distinct().collect()
    assert (0, 2000) in candidates and len(candidates) < 20
