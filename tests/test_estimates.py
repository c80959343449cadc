"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from bankloom.functions.sql import folded
from bankloom.plans.changes.sql import CHANGE_MESSAGES
from bankloom.plans.cleaning.sql import PAYMENTS, POSTED
from bankloom.plans.estimates import queries
from bankloom.sources.feed import EXPECTED_TOPICS
from tests.comparison import run_sql


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_values(estimates_df, sql: str, data_dir: str) -> list[tuple]:
    """Pair each estimated row with its exact values, using the first two columns as the group key."""
    exact_by_key = {row[:2]: row[2:] for row in run_sql(sql, data_dir)[1]}
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_by_key)
    return [(row, *exact_by_key[row[:2]]) for row in rows]


def is_quantile(
    estimate, sorted_values: list, quantile: float, tolerance: float
) -> bool:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    rank_error = tolerance * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - rank_error
        <= quantile * len(sorted_values)
        <= max_rank + rank_error
    )


def test_merchant_payers(spark, data_dir):
    sql = f"""
        SELECT merchant_id, period, count(*), count(DISTINCT src_account_id)
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), 'all']) AS period FROM ({POSTED}))
        WHERE 'NONE' NOT IN (merchant_id, src_account_id) GROUP BY ALL"""
    for row, count, payers in pair_with_exact_values(
        queries.approx_merchant_payers(spark, data_dir), sql, data_dir
    ):
        assert row.txn_count == count
        assert abs(row.payers - payers) <= max(1, 0.05 * payers)


def test_amount_quantiles(spark, data_dir):
    sql = f"""
        SELECT coalesce({folded("channel")}, 'NONE'), date_trunc('month', ts)::DATE, list_sort(list(amount))
        FROM ({PAYMENTS}) GROUP BY ALL"""
    for row, amounts in pair_with_exact_values(
        queries.approx_amount_quantiles(spark, data_dir), sql, data_dir
    ):
        assert row.txn_count == len(amounts)
        assert all(
            is_quantile(row[f"p{percentile}"], amounts, percentile / 100, 0.001)
            for percentile in (50, 95, 99)
        )


def test_feed_lag(spark, data_dir):
    sql = f"""
        SELECT topic, sent_at::DATE, list_sort(list(epoch_ms(sent_at) - source_ts_ms)) FROM ({CHANGE_MESSAGES})
        WHERE topic IN {EXPECTED_TOPICS} AND source_ts_ms IS NOT NULL GROUP BY ALL"""
    for row, lags in pair_with_exact_values(
        queries.approx_feed_lag(spark, data_dir), sql, data_dir
    ):
        assert (row.message_count, row.max_lag_ms) == (len(lags), lags[-1])
        assert all(
            is_quantile(row[f"p{percentile}_lag_ms"], lags, percentile / 100, 0.005)
            for percentile in (50, 99)
        )


def test_heavy_hitters(spark, data_dir):
    sql = f"""
        SELECT name, {folded("cell")} AS code, count(*), (SELECT count(*) FROM raw_transactions)
        FROM raw_transactions UNPIVOT (cell FOR name IN (src_account_id, dst_account_id, merchant_id))
        WHERE code IS NOT NULL GROUP BY 1, 2"""
    estimates = {
        row[:2]: row.row_estimate
        for row in queries.approx_heaviest_keys(spark, data_dir).collect()
    }
    for column, key, count, total in run_sql(sql, data_dir)[1]:
        estimate = estimates.pop((column, key), None)
        if estimate is None:
            assert count < 0.002 * total
        else:
            assert abs(estimate - count) <= 0.001 * total <= count
    assert not estimates
