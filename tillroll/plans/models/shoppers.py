"""Shopper segmentation and power user prediction."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_day, elapsed_days, make_day_interval
from tillroll.functions.measures import as_double, or_zero, ratio, record, sum_where
from tillroll.jobs import job
from tillroll.operators.ranking import with_running_totals
from tillroll.plans.models.training import fit_logistic_regression, publish_with_metrics
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder

HOLDOUT_ID_SUFFIXES = ("0", "1", "2", "3")
LOOK_BACK_DAYS = (30, 91, 183, 365)


def segment_shoppers(
    transactions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's receipt count, spend, idle days and k-means `segment`.

    Features are log-transformed and standardized. Segments are numbered from 0 by ascending receipt count.
    """
    users = materialize(
        filter_not_null(transactions, "user_id", "scan_date")
        .groupBy("user_id")
        .agg(
            F.count_distinct("receipt_id").alias("receipts"),
            as_double(or_zero(sum_where(F.col("final_sale") > 0, "final_sale"))).alias(
                "total_spend"
            ),
            F.max(truncate_to_day("scan_date")).alias("last_day"),
        )
    )
    user_count, last_day = users.agg(
        F.count("*"), F.max("last_day").cast("string")
    ).first()
    users = users.withColumn(
        "idle_days", F.datediff(F.lit(last_day).cast("date"), "last_day")
    ).drop("last_day")
    if not user_count:
        return users.withColumn("segment", F.lit(0))

    features = _standardized(
        users, [F.log1p(name) for name in ("receipts", "total_spend", "idle_days")]
    )
    vectors = users.select(array_to_vector(F.array(*features)).alias("features"))
    # The block solver fails when there are fewer distinct users than segments.
    model = KMeans(k=num_segments, seed=seed, tol=0.01, solver="row").fit(vectors)
    distances = [
        record(
            distance=sum(
                (x - float(c)) ** 2 for x, c in zip(features, centroid, strict=True)
            ),
            segment=segment_id,
        )
        for segment_id, centroid in enumerate(
            sorted(map(tuple, model.clusterCenters()))
        )
    ]
    return users.withColumn("segment", F.array_min(F.array(*distances))["segment"])


def score_future_scanning(
    transactions: DataFrame, horizon_days: int = 183, min_receipts: int = 5
) -> DataFrame:
    """Predict each user's probability (`score`) of scanning at least `min_receipts` receipts after a cutoff.

    The cutoff is `horizon_days` before the latest scan, and features use only scans up to it. Later scans
    determine the `became_heavy` label, which is used for training unless the user is `held_out`.
    """
    lines = filter_not_null(transactions, "user_id", "receipt_id", "scan_date")
    (latest_scan,) = lines.agg(F.max("scan_date").cast("string")).first()
    cutoff = F.lit(latest_scan).cast("timestamp_ntz") - make_day_interval(horizon_days)

    receipts = lines.groupBy("user_id", "receipt_id").agg(
        F.when(
            F.min("scan_date") <= cutoff, elapsed_days(F.min("scan_date"), cutoff)
        ).alias("days_before"),
        (F.max("scan_date") > cutoff).alias("scanned_after"),
    )
    days_before = F.col("days_before")
    past_receipts = F.count("days_before")
    features = [
        past_receipts,
        *[F.count_if(days_before <= days) for days in LOOK_BACK_DAYS],
        F.min(days_before),
        F.max(days_before),
        # Expected number of receipts since the last one, at the user's historical scan rate.
        F.min(days_before)
        * past_receipts
        / (F.max(days_before) - F.min(days_before) + LOOK_BACK_DAYS[0]),
    ]
    users = materialize(
        receipts.groupBy("user_id")
        .agg(
            past_receipts.alias("past_receipts"),
            (F.count_if("scanned_after") >= min_receipts).alias("became_heavy"),
            F.right("user_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES).alias("held_out"),
            F.array(*map(F.log1p, features)).alias("features"),
        )
        .where(F.col("past_receipts") > 0)
    )
    return users.withColumn(
        "score",
        fit_logistic_regression(users.where(~F.col("held_out")), "became_heavy"),
    ).drop("features")


def score_quality(scores: DataFrame) -> DataFrame:
    """Compute the holdout ROC AUC for the model score and for a baseline that ranks users by past receipts."""
    rankings = F.array(
        *[
            record(ranking=name, value=as_double(name))
            for name in ("score", "past_receipts")
        ]
    )
    label_counts = (
        scores.where("held_out")
        .select(F.inline(rankings), "became_heavy")
        .groupBy("ranking", "value")
        .agg(
            F.count_if("became_heavy").alias("heavy"),
            F.count_if(~F.col("became_heavy")).alias("light"),
        )
    )
    label_counts = with_running_totals(
        label_counts, ["value"], ["ranking"], lights=F.col("light")
    )
    positives = F.col("heavy")
    negatives = F.col("light")

    def compute_auc(ranking: str) -> Column:
        in_ranking = F.col("ranking") == ranking
        u_statistic = sum_where(
            in_ranking, positives * (F.col("lights") - negatives / 2)
        )
        return ratio(
            u_statistic, sum_where(in_ranking, positives * as_double("lights_overall"))
        )

    return label_counts.agg(
        or_zero(sum_where(F.col("ranking") == "score", positives + negatives)).alias(
            "held_out_users"
        ),
        compute_auc("score").alias("area_under_curve"),
        compute_auc("past_receipts").alias("baseline_area_under_curve"),
    )


def _standardized(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]


@job
def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by recency, frequency and monetary value (RFM)."""
    return segment_shoppers(DataFolder(spark, data_dir).transactions)


@job
def predict_power_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict from scan history which users will scan at least five receipts in the next six months."""
    scores = score_future_scanning(DataFolder(spark, data_dir).transactions)
    return publish_with_metrics("power_user_scores", scores, score_quality, work_dir)
