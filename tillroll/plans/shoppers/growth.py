"""Growth and retention over time.

Lines are first reduced to one row per user and period. A window over one user, or over the final
time series, then holds at most one row per calendar period, regardless of scan volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_day, elapsed_months, truncate_to_month
from tillroll.functions.measures import (
    as_double,
    or_zero,
    percent_change,
    ratio,
    sum_where,
)
from tillroll.jobs import job
from tillroll.operators.calendar import fill_gaps
from tillroll.plans import star
from tillroll.sources.data_folder import DataFolder


def compute_account_growth(users: DataFrame) -> DataFrame:
    """Compute new and total accounts, with percent growth, for each year from the first sign-up to the last."""
    signups = star.filter_not_null(star.accounts(users), "created_date").groupBy(
        F.year("created_date").alias("signup_year")
    )
    yearly_counts = fill_gaps(
        signups.agg(F.count("*").alias("new_accounts")), "signup_year", F.lit(1)
    )
    year_window = Window.orderBy("signup_year")
    return yearly_counts.withColumn(
        "total_accounts", F.sum("new_accounts").over(year_window)
    ).withColumns(
        {
            "new_growth_percent": percent_change(
                F.lag("new_accounts").over(year_window), "new_accounts"
            ),
            "total_growth_percent": percent_change(
                F.lag("total_accounts").over(year_window), "total_accounts"
            ),
        }
    )


def compute_monthly_user_flow(transactions: DataFrame) -> DataFrame:
    """Count monthly active users, split into new, retained and returning, along with lapsed users."""
    previous_month = F.lag("scan_month").over(
        Window.partitionBy("user_id").orderBy("scan_month")
    )
    gap_months = F.col("pause")
    monthly_counts = (
        _get_active_periods(
            transactions, truncate_to_month("scan_date").alias("scan_month")
        )
        .withColumn("pause", F.months_between("scan_month", previous_month))
        .groupBy("scan_month")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_months.isNull()).alias("new_users"),
            F.count_if(gap_months == 1).alias("retained_users"),
            F.count_if(gap_months > 1).alias("returning_users"),
        )
    )
    month_window = Window.orderBy("scan_month")
    return fill_gaps(
        monthly_counts, "scan_month", F.expr("INTERVAL 1 MONTH")
    ).withColumns(
        {
            "lapsed_users": or_zero(F.lag("active_users").over(month_window))
            - F.col("retained_users"),
            "yearly_growth_percent": percent_change(
                F.lag("active_users", 12).over(month_window), "active_users"
            ),
        }
    )


def count_rolling_active_users(
    transactions: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact active user counts for each day over trailing windows of `window_sizes` days.

    On each day, a user is counted only through their most recent active day. Each active day thus covers
    the interval until the user's next one, so users can be aggregated before intervals are exploded into days.
    `stickiness` is the count for the shortest window divided by the count for the longest.
    """
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = (
        _get_active_periods(transactions, truncate_to_day("scan_date").alias("day"))
        .withColumn(
            "covered_days",
            F.least(F.datediff(next_active_day, "day"), F.lit(max(window_sizes))),
        )
        .groupBy("day", "covered_days")
        .agg(F.count("*").alias("users"))
        .withColumn("last_day", F.max("day").over(Window.partitionBy()))
    )
    daily_counts = (
        intervals.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("covered_days") - 1))
        )
        .withColumn("scan_day", F.date_add("day", "days_ago"))
        .where(F.col("scan_day") <= F.col("last_day"))
        .groupBy("scan_day")
        .agg(
            *[
                or_zero(sum_where(F.col("days_ago") < size, "users")).alias(
                    f"users_{size}d"
                )
                for size in window_sizes
            ]
        )
    )
    stickiness = ratio(f"users_{min(window_sizes)}d", f"users_{max(window_sizes)}d")
    return fill_gaps(daily_counts, "scan_day", F.expr("INTERVAL 1 DAY")).withColumn(
        "stickiness", stickiness
    )


def compute_cohort_retention(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute retention and sales per monthly sign-up cohort, for each month with scans from sign-up onward."""
    cohort_members = star.filter_not_null(star.accounts(users), "created_date").select(
        "user_id", truncate_to_month("created_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        star.filter_not_null(transactions, "user_id", "scan_date")
        .groupBy("user_id", truncate_to_month("scan_date").alias("scan_month"))
        .agg(F.sum("final_sale").alias("sales"))
        .join(cohort_members, "user_id")
        .where(F.col("scan_month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            elapsed_months("cohort_month", "scan_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_accounts"), F.sum("sales").alias("total_sales"))
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_accounts",
        ratio("active_accounts", "cohort_size").alias("retention"),
        as_double("total_sales"),
    )


def _get_active_periods(transactions: DataFrame, period: Column) -> DataFrame:
    return (
        star.filter_not_null(transactions, "user_id", "scan_date")
        .select("user_id", period)
        .distinct()
    )


@job
def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in new and total accounts by calendar year."""
    return compute_account_growth(DataFolder(spark, data_dir).users)


@job
def monthly_activity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly growth into new, retained, returning and lapsed users."""
    return compute_monthly_user_flow(DataFolder(spark, data_dir).transactions)


@job
def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts for every calendar day."""
    return count_rolling_active_users(DataFolder(spark, data_dir).transactions)


@job
def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales for each monthly sign-up cohort by months since sign-up."""
    data = DataFolder(spark, data_dir)
    return compute_cohort_retention(data.users, data.transactions)
