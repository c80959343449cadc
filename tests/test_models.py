"""Test model accuracy on held-out data and handling of degenerate input."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from bankloom.entities import ACCOUNTS, LOGINS, MERCHANTS, TRANSACTIONS
from bankloom.operators.columns import literal_values
from bankloom.plans.bank import BankDataset
from bankloom.plans.cleaning.sql import CLEAN_ACCOUNTS, CLEAN_CUSTOMERS, PAYMENTS
from bankloom.plans.models import behaviour, categories, queries, risk
from bankloom.plans.models.training import fit_risk_model, with_risk_score
from bankloom.plans.monitoring.sql import CURRENT_ALERTS
from tests.comparison import assert_matches_sql, assert_same_rows


def compute_roc_auc(rows) -> float:
    """Compute ROC AUC from (id, label, score) rows, counting tied scores as half."""
    positives, negatives = (
        np.sort([score for _, label, score in rows if label is target])
        for target in (True, False)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def test_alert_scores_meet_auc_threshold_on_held_out_customers(spark, large_sample_dir):
    scored_df = queries.predict_customer_alerts(spark, large_sample_dir)
    labels_sql = f"""
        SELECT customer_id, coalesce(customer_id IN (SELECT entity_id FROM ({CURRENT_ALERTS})), false) AS alerted
        FROM ({CLEAN_CUSTOMERS})"""
    assert_matches_sql(scored_df.drop("score"), labels_sql, large_sample_dir)
    assert compute_roc_auc(scored_df.collect()) >= 0.7


@pytest.mark.parametrize(("customers", "alerted"), [(1, []), (6, []), (6, ["0"])])
def test_alert_scoring_handles_tiny_or_empty_class(spark, tmp_path, customers, alerted):
    features_df = spark.range(customers).selectExpr(
        "string(id) AS customer_id", "double(id) AS size"
    )
    scored_df = risk.score_alert_risk(
        features_df,
        literal_values(spark, "customer_id", alerted),
        str(tmp_path / "model"),
    )
    scores = {row.customer_id: row.score for row in scored_df.collect()}
    assert len(scores) == customers and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        scores[customer] == 0 for customer in alerted
    ), "a customer's own label must not reach their score"


def test_scoring_works_in_session_with_observed_metrics(spark):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    train_df = spark.range(10).selectExpr("double(id) AS size", "id >= 5 AS alerted")
    scored_rows = with_risk_score(
        train_df, fit_risk_model(train_df, ["size"], "alerted")
    ).collect()
    assert [row.score > 0.5 for row in sorted(scored_rows)] == [False] * 5 + [True] * 5


def test_decline_scores_meet_auc_threshold_on_later_transactions(
    spark, warehouse, large_sample_dir
):
    rows = queries.predict_declined_transactions(
        spark, large_sample_dir, out=warehouse.root
    ).collect()
    assert compute_roc_auc(rows) >= 0.7
    assert len(list(Path(warehouse.root).glob("models/declined_transactions/*"))) == 1


def test_decline_scores_have_no_label_leakage_and_match_reloaded_model(
    spark, odd_dir, tmp_path
):
    features_df = risk.build_transaction_features(
        *BankDataset(spark, odd_dir).for_joining(TRANSACTIONS, ACCOUNTS, MERCHANTS)
    )
    is_holdout = col("ts").cast("date") >= "2024-05-01"
    flipped_df = features_df.filter(is_holdout).replace(
        {"POSTED": "DECLINED", "DECLINED": "POSTED"}, subset="status"
    )
    scores_df = risk.score_decline_risk(
        features_df, "2024-05-01", str(tmp_path / "a")
    ).drop("declined")
    retrained_df = risk.score_decline_risk(
        features_df.filter(~is_holdout).union(flipped_df),
        "2024-05-01",
        str(tmp_path / "b"),
    )
    reloaded_df = with_risk_score(
        features_df.join(scores_df, "txn_id", "left_semi"),
        PipelineModel.load(str(tmp_path / "a")),
    )
    for actual_df in (retrained_df, reloaded_df):
        assert_same_rows(
            actual_df.select("txn_id", "score").collect(), scores_df.collect()
        )


def test_category_predictions_are_accurate_on_held_out_merchants(
    spark, large_sample_dir
):
    rows = queries.fill_merchant_categories(spark, large_sample_dir).collect()
    assert {row.predicted_category for row in rows} <= {
        row.category for row in rows
    } - {None}
    assert (
        np.mean(
            [row.predicted_category == row.category for row in rows if row.category]
        )
        >= 0.9
    )


def test_predicted_category_is_null_only_without_training_data(spark):
    def predict(*labels):
        rows = [(f"M-{i}", "Shop", None, category) for i, category in enumerate(labels)]
        merchants_df = spark.createDataFrame(
            rows, "merchant_id string, name string, mcc int, category string"
        )
        return [
            row.predicted_category
            for row in sorted(categories.predict_categories(merchants_df).collect())
        ]

    assert predict(None) == [None]
    assert predict("Food", None) == [None, "Food"]
    for num_unlabelled in range(4):
        assert predict("Food", *[None] * num_unlabelled, "Fuel")[
            :: num_unlabelled + 1
        ] == ["Fuel", "Food"]


def test_category_prediction_supports_high_cardinality_labels(spark):
    exprs = [
        "string(id) merchant_id",
        "'Shop ' || id % 7 name",
        "int(id % 300) mcc",
        "'K' || id % 300 category",
    ]
    rows = categories.predict_categories(spark.range(3000).selectExpr(*exprs)).collect()
    assert len(rows) == 3000 and all(
        row.predicted_category == row.category for row in rows
    )


def test_segments_explain_most_of_the_variance(spark, large_sample_dir):
    segments_df = queries.segment_customers(spark, large_sample_dir)
    counts_sql = f"""
        SELECT customer_id, count(*) AS payment_count FROM ({PAYMENTS}) JOIN ({CLEAN_ACCOUNTS})
        ON account_id = src_account_id GROUP BY ALL"""
    assert_matches_sql(
        segments_df.select("customer_id", "payment_count"), counts_sql, large_sample_dir
    )
    rows = np.array(segments_df.select("segment", *behaviour.CHANNEL_GROUPS).collect())

    def sum_of_squares(group):
        return group[:, 1:].var(axis=0).sum() * len(group)

    assert sum(
        sum_of_squares(rows[rows[:, 0] == segment]) for segment in range(4)
    ) <= 0.45 * sum_of_squares(rows)
    assert len(np.unique(rows, axis=0)) == len(np.unique(rows[:, 1:], axis=0))


def test_injected_anomalies_get_highest_daily_scores(spark):
    rng = Random(1)

    def make_payment(account, day, amount):
        ts = datetime(2024, 1, 1, 12) + timedelta(day)
        return "T", account, "NONE", "NONE", Decimal(amount), "USD", "POS", ts, "POSTED"

    baseline = [
        make_payment(f"A-{i}", day, rng.randint(20, 60))
        for i in range(20)
        for day in range(30)
    ]
    high_baseline = [
        make_payment("A-rich", day, rng.randint(8000, 9000)) for day in range(30)
    ]
    transactions_df = spark.createDataFrame(
        [*baseline, *high_baseline, make_payment("A-3", 10, 8500)], TRANSACTIONS.schema
    )
    accounts_df = spark.createDataFrame(
        [("A-5", "C-5")], "account_id string, customer_id string"
    )
    failed_login = ("L", "C-5", "D", "G", "WEB", datetime(2024, 1, 21), "failure")
    logins_df = spark.createDataFrame([failed_login] * 15, LOGINS.schema)
    daily_scores = behaviour.score_daily_anomalies(
        behaviour.compute_daily_account_metrics(transactions_df, accounts_df, logins_df)
    ).collect()
    assert len(daily_scores) == 21 * 30
    assert {
        (row.account_id, row.activity_date.day, row.main_reason)
        for row in daily_scores
        if row.score > 3
    } == {
        ("A-3", 11, "paid_amount"),
        ("A-5", 21, "failed_logins"),
    }
