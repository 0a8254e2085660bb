"""Reports over transactions and users bucketed by user, for when the users table is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import job
from tillroll.plans.reports.publishing import Report, stacked
from tillroll.plans.reports.totals import (
    METRIC_KEY,
    ReportTotals,
    build_reports_from_metrics,
)
from tillroll.plans.shoppers.activity import account_activity
from tillroll.scratch import materialize, scratch_folder
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.sources.tally import sum_by_key
from tillroll.sources.user_buckets import UserBuckets


def build_bucketed_reports(
    buckets: UserBuckets, products: DataFrame
) -> dict[Report, DataFrame]:
    """Build the three headline reports. For bucketed users, only aggregated sums are shuffled."""
    totals = ReportTotals.sum(
        ReportTotals.of(*subset, products)
        for subset in (buckets.ordinary, buckets.crowded)
    )
    return build_reports_from_metrics(
        materialize(sum_by_key(totals.figures(), METRIC_KEY))
    )


def _get_or_create_user_buckets(data: DataFolder, work_dir: str | None) -> UserBuckets:
    """Bucket the stored transactions and users by user. An existing table in `work_dir` is reused without a refresh."""
    buckets = UserBuckets(
        Table(data.spark, f"{work_dir or scratch_folder(data.spark)}/user_buckets")
    )
    if not buckets.table.exists():
        buckets.replace(data.transactions, data.users)
    return buckets


@job
def bucketed_headline_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bucket the stored transactions by user once, then run the headline reports without reshuffling them."""
    data = DataFolder(spark, data_dir)
    return stacked(
        build_bucketed_reports(
            _get_or_create_user_buckets(data, work_dir), data.products
        ).items()
    )


@job
def bucketed_user_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bucket the stored transactions by user once, then summarize account activity within each bucket."""
    return _get_or_create_user_buckets(DataFolder(spark, data_dir), work_dir).per_user(
        account_activity
    )
