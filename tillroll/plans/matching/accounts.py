"""Account matching: suggest corrections for mistyped user ids and link accounts that scan the same receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.identity import ascii_lower
from tillroll.functions.measures import or_zero
from tillroll.jobs import job
from tillroll.operators.components import connected_components
from tillroll.operators.near_matches import one_edit_matches
from tillroll.operators.skew import skew_join, with_group_totals
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder


def suggest_id_repairs(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """For each unknown user id, count the known ids within one edit of it, ignoring case.

    `repaired_id` is set only when there is exactly one candidate.
    """
    known_ids = (
        filter_not_null(users, "id").select(F.col("id").alias("user_id")).distinct()
    )
    # Avoid an anti join: Spark would push it below the aggregation and shuffle all lines of a hot user id to one task.
    orphans = materialize(
        filter_not_null(transactions, "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("line_count"))
        .join(known_ids.withColumn("known", F.lit(True)), "user_id", "left")
        .where(F.isnull("known"))
        .select("user_id", "line_count", ascii_lower("user_id").alias("typed"))
    )
    normalized_ids = known_ids.groupBy(ascii_lower("user_id").alias("meant")).agg(
        F.count("*").alias("ids"), F.min("user_id").alias("id")
    )
    candidates = (
        one_edit_matches(
            orphans.select("typed").distinct(), normalized_ids.select("meant")
        )
        .join(normalized_ids, "meant")
        .groupBy("typed")
        .agg(F.sum("ids").alias("ids"), F.min("id").alias("id"))
    )
    return orphans.join(candidates, "typed", "left").select(
        "user_id",
        "line_count",
        or_zero("ids").alias("candidate_count"),
        F.when(F.col("ids") == 1, F.col("id")).alias("repaired_id"),
    )


def account_groups(transactions: DataFrame) -> DataFrame:
    """Group users who share receipts into connected components, returning one row per user.

    Each user of a shared receipt is linked only to the receipt's minimum user id, which yields the same
    components as linking every pair.
    """
    scans = filter_not_null(transactions, "receipt_id", "user_id").select(
        "receipt_id", "user_id"
    )
    shared_receipts = materialize(
        scans.groupBy("receipt_id")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .where(F.col("first_user") != F.col("last_user"))
        .drop("last_user")
    )
    shared_scans = materialize(
        skew_join(scans, shared_receipts, "receipt_id").distinct()
    )
    members = (
        connected_components(shared_scans.select("user_id", "first_user"))
        .toDF("user_id", "group_id")
        .join(
            shared_scans.groupBy("user_id").agg(F.count("*").alias("shared_receipts")),
            "user_id",
        )
    )
    members = with_group_totals(members, ["group_id"], group_size=F.count("*"))
    return members.select("user_id", "group_id", "group_size", "shared_receipts")


@job
def orphan_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known account for each unknown user id, so that its lines can be included in reports."""
    data = DataFolder(spark, data_dir)
    return suggest_id_repairs(data.transactions, data.users)


@job
def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that scan the same receipts, such as households or one person with multiple accounts."""
    return account_groups(DataFolder(spark, data_dir).transactions)
