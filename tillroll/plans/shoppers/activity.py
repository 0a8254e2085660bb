"""Per-user scan activity metrics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_days
from tillroll.functions.measures import as_double, or_zero
from tillroll.jobs import job
from tillroll.plans import star
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder


def account_activity(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per account with its line, receipt and store counts, spend, and first and last scan."""
    scan_stats = (
        star.filter_not_null(transactions, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.sum("final_sale").alias("total_spend"),
            F.min("scan_date").alias("first_scan"),
            F.max("scan_date").alias("last_scan"),
        )
    )
    # Two distinct counts in one aggregate would triple the rows and force a shuffle, even if partitioned by user.
    store_counts = (
        star.filter_not_null(transactions, "user_id")
        .groupBy("user_id")
        .agg(F.count_distinct("store_name").alias("stores"))
    )
    return (
        star.accounts(users)
        .join(scan_stats, "user_id", "left")
        .join(store_counts, "user_id", "left")
        .select(
            "user_id",
            "created_date",
            *[
                or_zero(name).alias(name)
                for name in ("line_count", "receipts", "stores")
            ],
            as_double("total_spend"),
            "first_scan",
            "last_scan",
            elapsed_days("created_date", "first_scan").alias("days_to_first_scan"),
        )
    )


def get_most_active_users(transactions: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Return users whose receipt count is at or above the exact `quantile` across all users, including ties."""
    user_stats = materialize(
        star.filter_not_null(transactions, "user_id")
        .groupBy("user_id")
        .agg(
            F.count_distinct("receipt_id").alias("receipts"),
            as_double(F.sum("final_sale")).alias("total_spend"),
            F.max("scan_date").alias("last_scan"),
        )
    )
    threshold = _compute_count_quantile(
        user_stats, "receipts", Fraction(str(quantile))
    ).scalar()
    return user_stats.withColumn("threshold", threshold).where(
        F.col("receipts") >= F.col("threshold")
    )


def _compute_count_quantile(
    df: DataFrame, column: str, quantile: Fraction
) -> DataFrame:
    """Compute the linearly interpolated quantile of a count column as a single-value DataFrame.

    Counts that sum to n have at most about sqrt(2n) distinct values, so their histogram is small
    for any table. Positions are scaled by the quantile's denominator to keep them integers, since
    a rounding error could push the threshold above a count that should equal it.
    """
    histogram = df.groupBy(column).count()
    histogram = histogram.select(
        column,
        F.sum("count").over(Window.orderBy(column)).alias("through"),
        ((F.sum("count").over(Window.partitionBy()) - 1) * quantile.numerator).alias(
            "position"
        ),
    )
    scale = quantile.denominator
    position = F.col("position")
    lower = F.min(F.when(F.col("through") * scale > position, F.col(column)))
    upper = F.min(F.when((F.col("through") - 1) * scale >= position, F.col(column)))
    return histogram.agg(
        (lower * scale + (upper - lower) * F.max(position % scale)) / scale
    )


@job
def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scan activity per account, including accounts with no scans."""
    data = DataFolder(spark, data_dir)
    return account_activity(data.users, data.transactions)


@job
def power_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users at or above the 90th percentile of receipts scanned, with their spend and last scan."""
    return get_most_active_users(DataFolder(spark, data_dir).transactions)
