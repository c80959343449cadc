"""Test that prefiltering rows with a key bitmap never changes the result, even if the bitmap is saturated."""

from __future__ import annotations

import pytest

from bankloom.entities import TRANSACTIONS
from bankloom.operators import key_filter
from bankloom.plans.cleaning import rows
from bankloom.plans.cleaning.sql import TYPED_TABLE_QUERIES
from bankloom.sources.dataset import Dataset
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("words", [2, key_filter.MAX_WORDS])
def test_deduplicating_only_duplicate_keys_matches_reference_sql(
    spark, monkeypatch, odd_dir, words
):
    monkeypatch.setattr(rows, "MIN_BYTES_TO_SIFT", 0)
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    cleaning = rows.StoredCleaning(
        Dataset(spark, odd_dir).raw(TRANSACTIONS), TRANSACTIONS
    )
    assert_matches_sql(cleaning.typed, TYPED_TABLE_QUERIES["transactions"], odd_dir)


def test_differences_include_swapped_nulls_and_unmatched_keys(spark):
    old_df = spark.sql(
        "VALUES (1, 'x', NULL), (2, 'x', 'y'), (3, NULL, NULL) t(id, a, b)"
    )
    new_df = spark.sql(
        "VALUES (1, NULL, 'x'), (2, 'x', 'y'), (4, NULL, NULL) t(id, a, b)"
    )
    split_dfs = key_filter.KeyFilter.of_differences(old_df, new_df, ["id"]).split(
        old_df.union(new_df)
    )
    assert [sorted(row.id for row in df.collect()) for df in split_dfs] == [
        [1, 1, 3, 4],
        [2, 2],
    ]
