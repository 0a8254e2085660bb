"""Shared helpers for fitting a classifier and publishing predictions with their holdout metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import scratch_folder
from tillroll.sources.results import ResultFolder

log = logging.getLogger(__name__)

_REGULARIZATION = 0.005
_TOLERANCE = 1e-4


def fit_logistic_regression(train_df: DataFrame, label: str) -> Column:
    """Fit a logistic regression of a boolean `label` on the `features` array and return the predicted probability.

    The result is a plain column expression over `features`. If the training data does not contain
    both classes, no model is fitted and the result is a constant.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    vectors = train_df.select(
        array_to_vector("features").alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE).fit(vectors)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def publish_with_metrics(
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    work_dir: str | None,
) -> DataFrame:
    """Save predictions as `name` and the metrics row from `evaluate` as `<name>_quality`; return the predictions."""
    spark = predictions.sparkSession
    results = ResultFolder(spark, f"{work_dir or scratch_folder(spark)}/results")
    results.save(name, predictions)
    saved_predictions = results.read(name)
    metrics = evaluate(saved_predictions).toArrow()
    results.save(f"{name}_quality", spark.createDataFrame(metrics))
    log.info("Held-out quality of %s: %s", name, metrics.to_pylist()[0])
    return saved_predictions
