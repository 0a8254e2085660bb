"""Impute missing product brands from the brands of similar products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.identity import extract_company_prefix
from tillroll.functions.labels import real_brand
from tillroll.jobs import job
from tillroll.operators.backoff import CONTEXT, join_with_backoff, with_contexts
from tillroll.plans.models.training import publish_with_metrics
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder

HOLDOUT_MODULUS = 5

# Grouping keys for similar products. The last level matches all products, so every product gets a prediction.
BRAND_BACKOFF_LEVELS = (
    ("company", "category_3"),
    ("company", "category_2"),
    ("manufacturer", "category_2"),
    ("company",),
    ("manufacturer",),
    ("category_2",),
    (),
)


def build_barcode_features(products: DataFrame) -> DataFrame:
    """Return one feature row per barcode, with `known_brand` set if its rows have exactly one distinct brand.

    The manufacturer is masked for `held_out` barcodes to prevent target leakage.
    """
    brand = real_brand()
    barcodes = (
        filter_not_null(products, "barcode")
        .groupBy("barcode")
        .agg(
            F.when(F.min(brand) == F.max(brand), F.min(brand)).alias("known_brand"),
            *[
                F.min(name).alias(name)
                for name in ("category_2", "category_3", "manufacturer")
            ],
        )
        .withColumn(
            "held_out",
            F.col("known_brand").isNotNull()
            & (F.col("barcode") % HOLDOUT_MODULUS == 0),
        )
    )
    return barcodes.withColumns(
        {
            "company": extract_company_prefix(),
            "manufacturer": F.when(~F.col("held_out"), F.col("manufacturer")),
        }
    )


def predict_brands(barcodes: DataFrame) -> DataFrame:
    """Return a `predicted_brand` for each barcode feature row that is held out or has no known brand.

    Each group of similar products yields its most frequent training brand, and the most confident one is used.
    Confidence is the brand's share of the group, with 1 added to the denominator to penalize small groups.
    """
    votes = F.col("votes")
    candidates = (
        with_contexts(barcodes.where(_is_training()), BRAND_BACKOFF_LEVELS)
        .groupBy(*CONTEXT, "known_brand")
        .agg(F.count("*").alias("votes"))
        .groupBy(*CONTEXT)
        .agg(
            _most_frequent_brand().alias("predicted_brand"),
            (F.max(votes) / (F.sum(votes) + 1)).alias("confidence"),
        )
    )
    to_predict = barcodes.where(~_is_training())
    predictions = join_with_backoff(
        to_predict, "barcode", candidates, BRAND_BACKOFF_LEVELS, -F.col("confidence")
    )
    return predictions.select(
        "barcode", "held_out", "known_brand", "predicted_brand", "confidence"
    )


def evaluate_brand_predictions(
    predictions: DataFrame, barcodes: DataFrame
) -> DataFrame:
    """Compute holdout accuracy for the model and for a baseline that predicts the most frequent training brand."""
    brand_counts = (
        barcodes.where(_is_training())
        .groupBy("known_brand")
        .agg(F.count("*").alias("votes"))
    )
    holdout = predictions.where("held_out").withColumn(
        "commonest", brand_counts.agg(_most_frequent_brand()).scalar()
    )
    return holdout.agg(
        F.count("*").alias("held_out_barcodes"),
        F.avg(F.equal_null("known_brand", "predicted_brand").cast("int")).alias(
            "accuracy"
        ),
        F.avg(F.equal_null("known_brand", "commonest").cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _is_training() -> Column:
    return F.col("known_brand").isNotNull() & ~F.col("held_out")


def _most_frequent_brand() -> Column:
    return F.min_by("known_brand", F.struct(-F.col("votes"), "known_brand"))


@job
def impute_missing_brand(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict missing catalog brands from each product's barcode, categories and manufacturer."""
    barcodes = materialize(build_barcode_features(DataFolder(spark, data_dir).products))
    predictions = predict_brands(barcodes)
    return publish_with_metrics(
        "predicted_brands",
        predictions,
        lambda df: evaluate_brand_predictions(df, barcodes),
        work_dir,
    )
