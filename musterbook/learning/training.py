"""Shared helpers for model training, persistence, scoring and evaluation.

A job's output directory holds the ``model`` and a single-row JSON dataset of ``quality`` metrics.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, when

from musterbook.scratch import checkpoint
from musterbook.sources.datasets import store

logger = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 4096
# Features are already on a unit scale. Standardizing would under-regularize rare categories.
_LINEAR_MODEL_PARAMS = {"maxIter": 30, "tol": 1e-4, "standardization": False}


def predict_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    output_dir: str,
    penalty: float = 5,
) -> DataFrame:
    """Fit a logistic regression and add ``estimate``, the probability that ``label`` is 1.

    ``penalty`` sets the L2 regularization: roughly the rows a category needs to have an effect.
    """
    prediction_expr = vector_to_array("probability")[1]
    return _fit_and_predict(
        LogisticRegression,
        prediction_expr,
        train_df,
        test_df,
        features,
        output_dir,
        penalty,
    )


def predict_share(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    output_dir: str,
    penalty: float = 5,
) -> DataFrame:
    """Fit a ridge regression and add ``estimate``, the predicted ``label`` clipped to [0, 1]."""
    prediction_expr = expr("least(1D, greatest(0D, prediction))")
    return _fit_and_predict(
        LinearRegression,
        prediction_expr,
        train_df,
        test_df,
        features,
        output_dir,
        penalty,
    )


def save_and_reload(model: PipelineModel, output_dir: str) -> PipelineModel:
    """Save a model to a new directory and reload it as a downstream job would."""
    model.write().save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")


def report_quality(metrics: DataFrame, output_dir: str) -> None:
    """Write and log a single-row DataFrame of evaluation metrics."""
    stored = store(metrics, f"{output_dir}/quality", "json")
    logger.info("quality of %s: %s", output_dir, stored.first().asDict())


def report_ranking_quality(scored: DataFrame, output_dir: str) -> None:
    """Report the area under the ROC curve, the mean ``estimate`` and the mean ``label``."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="estimate").evaluate(scored)
    has_both_classes = F.min("label") < F.max("label")
    metrics = scored.agg(
        count("*").alias("scored_rows"),
        when(has_both_classes, lit(auc)).alias("area_under_roc"),
        avg("estimate").alias("mean_estimate"),
        avg("label").alias("true_share"),
    )
    report_quality(metrics, output_dir)


def _fit_and_predict(
    estimator_cls: type[Estimator],
    prediction_expr: Column,
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    output_dir: str,
    penalty: float,
) -> DataFrame:
    """Fit and save a model, then score ``test_df``. Feature hashing handles unseen categories."""
    row_count, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        logger.warning(
            "nothing to learn from %d rows; %s gets no model", row_count, output_dir
        )
        return test_df.withColumn(
            "estimate", lit(0.5 if min_label is None else min_label)
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    estimator = estimator_cls(regParam=penalty / row_count, **_LINEAR_MODEL_PARAMS)
    if estimator.hasParam("solver"):
        estimator.setSolver("l-bfgs")
    model = save_and_reload(
        Pipeline(stages=[hasher, estimator]).fit(train_df), output_dir
    )
    return checkpoint(
        model.transform(test_df).select(
            *test_df.columns, prediction_expr.alias("estimate")
        )
    )
