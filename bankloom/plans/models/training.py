"""Shared training utilities: a risk classifier and out-of-fold prediction to avoid label leakage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, pmod, when, xxhash64

from bankloom.operators.columns import union_all
from bankloom.session import run_in_parallel
from bankloom.sources.folders import new_scratch_path

# Feature hashing keeps the model size fixed, even when dirty data inflates a column's cardinality.
NUM_HASH_FEATURES = 4096
NUM_FOLDS = 3


def log_scale(value: Column | str) -> Column:
    """Return ``log1p(abs(value))`` for a count or amount, treating null as 0."""
    return log1p(F.abs(coalesce(value, lit(0))))


def fit_risk_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel | None:
    """Fit a logistic regression of a boolean label on numeric and string features; return None for empty input."""
    if train_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=20, tol=1e-4
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        train_df.withColumn("label", col(label_col).cast("double"))
    )
    # Save and reload the model to drop its training summary. The summary references the SparkSession, which is
    # not serializable once any of its jobs has used an Observation.
    path = new_scratch_path(train_df.sparkSession, "model")
    model.stages[-1].save(path)
    return PipelineModel([hasher, LogisticRegressionModel.load(path)])


def with_risk_score(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``score`` column with the positive-class probability, or 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn("score", lit(0.5))
    # Round away floating-point noise, which varies with the order in which partial sums are merged.
    return model.transform(df).select(
        *df.columns, F.round(vector_to_array("probability")[1], 6).alias("score")
    )


def cross_val_predict(
    df: DataFrame, key: str, fit_predict: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Split a materialized DataFrame into folds by key, and union ``fit_predict(train_df, test_df)`` across folds."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    # Pin the min and max keys to different folds so that every fold has training data, even on tiny inputs.
    fold = (
        when(col(key) == min_key, 0)
        .when(col(key) == max_key, 1)
        .otherwise(pmod(xxhash64(key), NUM_FOLDS))
    )

    def predict_fold(fold_index: int) -> DataFrame:
        return fit_predict(df.filter(fold != fold_index), df.filter(fold == fold_index))

    return union_all(run_in_parallel(df.sparkSession, predict_fold, range(NUM_FOLDS)))
