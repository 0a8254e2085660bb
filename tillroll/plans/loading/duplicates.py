"""Row-level duplicate reports for a delivery, and less lossy alternatives to the default deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import job
from tillroll.operators import reconcile
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import LINE_NO, PRODUCTS, TRANSACTIONS


@job
def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each source transaction row whose scan also appears on another row, before deduplication."""
    flagged = reconcile.mark_duplicates(
        DataFolder(spark, data_dir).cleaned(TRANSACTIONS), TRANSACTIONS
    )
    return flagged.select(
        LINE_NO, "receipt_id", "group_size", "first_line_no", "is_duplicate"
    )


@job
def detect_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting values among duplicates of a receipt item, for the source system to resolve."""
    return reconcile.list_conflicts(
        DataFolder(spark, data_dir).cleaned(TRANSACTIONS), TRANSACTIONS
    )


@job
def reconcile_receipt_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates of each receipt item. Unlike the default load, this keeps all of a receipt's items."""
    return reconcile.reconcile_items(
        DataFolder(spark, data_dir).cleaned(TRANSACTIONS), TRANSACTIONS
    )


@job
def reconcile_keep_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consistent product duplicates, and keep every version of a conflicting barcode for manual review."""
    return reconcile.keep_conflicting_versions(
        DataFolder(spark, data_dir).cleaned(PRODUCTS), PRODUCTS
    )


@job
def reconcile_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the transaction load handles each source row, and which of its values are discarded."""
    return reconcile.trace_reconciliation(
        DataFolder(spark, data_dir).cleaned(TRANSACTIONS), TRANSACTIONS
    )
