"""Resolve conflicting product rows for a barcode with a classifier trained on curator labels.

Incorrect rows tend to contain value pairs that are rare in the rest of the delivery, such as a brand with
another company's barcode or with a category it does not sell in. The features therefore measure how many
rows share each value pair, and the classifier uses them to predict whether a curator would accept the row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.identity import extract_company_prefix
from tillroll.functions.labels import PLACEHOLDER_BRAND, real_brand
from tillroll.functions.measures import or_zero
from tillroll.jobs import job
from tillroll.operators.backoff import CONTEXT, with_contexts
from tillroll.operators.reconcile import column_conflicts
from tillroll.operators.skew import skew_join
from tillroll.plans.models.training import fit_logistic_regression, publish_with_metrics
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import LINE_NO, PRODUCTS

HOLDOUT_MODULUS = 4

FEATURE_PAIRS = (
    ("company", "manufacturer"),
    ("company", "real_brand"),
    ("company", "category_2"),
    ("manufacturer", "real_brand"),
    ("real_brand", "category_2"),
    ("category_1", "category_2"),
    ("category_2", "category_3"),
)

_TEXT_COLUMNS = [name for name in PRODUCTS.columns if name != "barcode"]


def resolve_conflicts(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `chosen_line_no` and its `confidence` for each barcode whose cleaned rows conflict.

    Labels for `held_out` barcodes are excluded from training so they can be used for evaluation.
    `products` is scanned several times and should be cheap to read.
    """
    candidates = materialize(_build_candidate_features(products))
    train_df = materialize(candidates.where(~_is_held_out()).join(labels, LINE_NO))
    probability = F.col("chance")
    return (
        candidates.withColumn("chance", fit_logistic_regression(train_df, "accepted"))
        .groupBy("barcode")
        .agg(
            F.count("*").alias("candidate_count"),
            _is_held_out().alias("held_out"),
            F.max_by(LINE_NO, F.struct(probability, LINE_NO)).alias("chosen_line_no"),
            or_zero(F.try_divide(F.max(probability), F.sum(probability))).alias(
                "confidence"
            ),
        )
    )


def evaluate_resolutions(
    resolutions: DataFrame, products: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the accuracy of the chosen lines and of a baseline that always picks the last line.

    Only held-out barcodes with both accepted and rejected lines are evaluated.
    """
    accepted = F.col("accepted").eqNullSafe(True)
    lines = products.select("barcode", LINE_NO).join(labels, LINE_NO, "left")
    return (
        skew_join(lines, resolutions.where("held_out"), "barcode", probe=products)
        .groupBy("barcode")
        .agg(
            column_conflicts("accepted").alias("judged"),
            F.bool_or(accepted & (F.col(LINE_NO) == F.col("chosen_line_no")))
            .cast("int")
            .alias("chosen_is_right"),
            F.max_by(accepted, LINE_NO).cast("int").alias("last_is_right"),
        )
        .where("judged")
        .agg(
            F.count("*").alias("held_out_barcodes"),
            F.avg("chosen_is_right").alias("accuracy"),
            F.avg("last_is_right").alias("baseline_accuracy"),
        )
    )


def _is_held_out() -> Column:
    return F.col("barcode") % HOLDOUT_MODULUS == 0


def _build_candidate_features(products: DataFrame) -> DataFrame:
    """Return `line_no`, `barcode` and `features` for every row of each barcode that has conflicts."""
    df = products.withColumns(
        {"company": extract_company_prefix(), "real_brand": real_brand()}
    )
    conflicts = (
        filter_not_null(df, "barcode")
        .groupBy("barcode")
        .agg(
            reduce(or_, map(column_conflicts, _TEXT_COLUMNS)).alias("disputed"),
            F.max(LINE_NO).alias("last_line"),
        )
        .where("disputed")
    )
    candidates = skew_join(df, conflicts, "barcode")

    pair_counts = with_contexts(df, FEATURE_PAIRS).groupBy(*CONTEXT).count()
    pair_counts_by_line = (
        skew_join(
            with_contexts(candidates, FEATURE_PAIRS).select(LINE_NO, *CONTEXT),
            pair_counts,
            CONTEXT,
        )
        .groupBy(LINE_NO)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("level", "count"))).alias(
                "rows_by_pairing"
            )
        )
    )
    features = [
        F.col(LINE_NO) == F.col("last_line"),
        F.col("brand") == PLACEHOLDER_BRAND,
    ]
    features += map(F.isnull, _TEXT_COLUMNS)
    for level in range(len(FEATURE_PAIRS)):
        pair_count = F.col("rows_by_pairing")[level]
        features += [F.log(pair_count), pair_count == 1]
    return candidates.join(pair_counts_by_line, LINE_NO, "left").select(
        LINE_NO,
        "barcode",
        F.array(*[or_zero(feature.cast("double")) for feature in features]).alias(
            "features"
        ),
    )


@job
def learned_conflict_resolution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve conflicting product rows with a model trained on curator labels instead of keeping the last row."""
    data = DataFolder(spark, data_dir)
    products = materialize(data.cleaned(PRODUCTS))
    labels = data.conflict_labels
    resolutions = resolve_conflicts(products, labels)
    return publish_with_metrics(
        "settled_disputes",
        resolutions,
        lambda df: evaluate_resolutions(df, products, labels),
        work_dir,
    )
