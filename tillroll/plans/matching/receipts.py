"""Detect duplicate purchases recorded under different receipt ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_seconds
from tillroll.functions.identity import row_hash
from tillroll.functions.measures import as_double
from tillroll.jobs import job
from tillroll.operators.sizing import with_size_stats
from tillroll.operators.skew import skew_join
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder

# Columns that describe the purchase itself, excluding scan metadata.
PURCHASE_COLUMNS = (
    "purchase_date",
    "store_name",
    "barcode",
    "final_quantity",
    "final_sale",
)

_FINGERPRINT_COLUMNS = ["item_count", "digest_1", "digest_2"]


def fingerprint_receipts(transactions: DataFrame) -> DataFrame:
    """Return each receipt's `scan_time`, distinct item count, and a 128-bit digest of its item set.

    The digest is the XOR of the item hashes. It takes constant space, so a receipt's lines are
    never collected into a list. Among a trillion receipts, the probability of any digest collision
    is about one in 10^15.
    """
    return (
        filter_not_null(transactions, "receipt_id")
        .groupBy(
            "receipt_id",
            *[
                row_hash(PURCHASE_COLUMNS, seed).alias(f"hash_{seed}")
                for seed in (1, 2)
            ],
        )
        .agg(F.min("scan_date").alias("scan_time"))
        .groupBy("receipt_id")
        .agg(
            F.min("scan_time").alias("scan_time"),
            F.count("*").alias("item_count"),
            *[F.bit_xor(f"hash_{seed}").alias(f"digest_{seed}") for seed in (1, 2)],
        )
    )


def find_duplicate_receipts(transactions: DataFrame) -> DataFrame:
    """Return each receipt whose content was scanned earlier under another id, paired with the original."""
    receipts = materialize(fingerprint_receipts(transactions))
    earliest_scan = F.min(
        F.struct(F.isnull("scan_time").alias("undated"), "scan_time", "receipt_id")
    )
    originals = receipts.groupBy(_FINGERPRINT_COLUMNS).agg(
        earliest_scan.alias("original"), F.count("*").alias("scans")
    )
    duplicates = materialize(
        skew_join(
            receipts,
            with_size_stats(originals.where(F.col("scans") > 1)),
            _FINGERPRINT_COLUMNS,
        )
        .where(F.col("receipt_id") != F.col("original.receipt_id"))
        .select(
            "receipt_id",
            F.col("original.receipt_id").alias("original_receipt_id"),
            "item_count",
            as_double(elapsed_seconds("original.scan_time", "scan_time")).alias(
                "seconds_later"
            ),
        )
    )
    by_same_user = _scanned_by_same_user(transactions, duplicates).withColumn(
        "same_user", F.lit(True)
    )
    return duplicates.join(by_same_user, "receipt_id", "left").select(
        "receipt_id",
        "original_receipt_id",
        "item_count",
        F.isnotnull("same_user").alias("same_user"),
        "seconds_later",
    )


def _scanned_by_same_user(transactions: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each `receipt_id` in a duplicate group that shares a user with the group's original."""
    join_keys = ["original_receipt_id", "user_id"]
    group_members = duplicates.select(
        F.explode(F.array("receipt_id", "original_receipt_id")).alias("receipt_id"),
        "original_receipt_id",
    ).distinct()
    scans = filter_not_null(transactions, "user_id").select("receipt_id", "user_id")
    scans = materialize(skew_join(scans, group_members, "receipt_id").distinct())
    original_scans = scans.where(
        F.col("receipt_id") == F.col("original_receipt_id")
    ).select(join_keys)
    return (
        skew_join(scans, original_scans, join_keys, "left_semi")
        .select("receipt_id")
        .distinct()
    )


@job
def rescanned_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases rescanned under a new receipt id, which reconciliation by id cannot detect."""
    return find_duplicate_receipts(DataFolder(spark, data_dir).transactions)
