"""Merge transaction deliveries into the history table and incrementally refresh its summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.measures import as_double, or_zero
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.sieve import bloom_semi_join, bloom_anti_join
from tillroll.operators.sizing import with_size_stats
from tillroll.plans import star
from tillroll.plans.merging.ledger import (
    Delivery,
    get_applied_delivery_ids,
    create_working_copy,
)
from tillroll.scratch import materialize, scratch_folder, scratch_scope
from tillroll.session import run_concurrently
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.indexed_history import IndexedHistory
from tillroll.sources.table import (
    COMPRESSION,
    CommitMetadata,
    Table,
    month_partition,
    collect_month_partitions,
)
from tillroll.specs import TRANSACTIONS

_SUMMARY_KEY = ["purchase_month", "brand"]
_SUMMARISED_COLUMNS = ["purchase_date", "barcode", "final_quantity", "final_sale"]


@scratch_scope()
def apply_transaction_delivery(
    history: Table, delivery: Delivery, rejects: Table
) -> None:
    """Idempotently merge a delivery into a history table partitioned by scan month.

    A resent receipt replaces all its existing lines, across partitions. The history index locates them, so no
    other partitions are read, and only partitions with deleted lines are rewritten. Rows without a receipt
    id go to `rejects`.
    """
    if delivery.is_in(history):
        return
    tasks = [
        partial(delivery.reject, delivery.unkeyed(), rejects),
        lambda: materialize(delivery.items(), COMPRESSION),
    ]
    _, incoming = run_concurrently(history.spark, tasks)
    indexed = IndexedHistory.open(history)
    deletes = materialize(_resent_lines(indexed, incoming), COMPRESSION)
    resent_ids = with_size_stats(deletes.select("receipt_id").distinct())
    by_outcome = {
        "replaced": bloom_semi_join(incoming, resent_ids),
        "inserted": bloom_anti_join(incoming, resent_ids),
    }
    inserts = union_all(
        lines.withColumn("outcome", F.lit(outcome))
        for outcome, lines in by_outcome.items()
    )
    indexed.exchange(
        deletes,
        inserts.withColumn("delivery_id", F.lit(delivery.id)),
        delivery.entry_for(history),
    )


def resent_receipts(history: Table, delivery: Delivery) -> DataFrame:
    """Return the existing line count and sales that a delivery would replace, by receipt and scan month."""
    lines = _resent_lines(IndexedHistory.open(history), delivery.keyed())
    return lines.groupBy(
        "receipt_id", truncate_to_month("scan_date").alias("scan_month")
    ).agg(
        F.count("*").alias("stored_lines"),
        as_double(or_zero(F.sum("final_sale"))).alias("stored_sales"),
    )


def with_latest_outcomes(history: Table) -> DataFrame:
    """Return the history with each line's `outcome` for the latest delivery: `inserted`, `replaced` or `kept`."""
    is_latest = F.col("delivery_id") == get_applied_delivery_ids(history)[-1]
    outcome = F.when(is_latest, F.col("outcome")).otherwise("kept")
    return history.read().select(*TRANSACTIONS.columns, outcome.alias("outcome"))


def monthly_brand_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate `line_count` and exact `total_sales` by purchase month and brand.

    The optional `weight` column defaults to 1. A weight of -1 retracts a line from an earlier summary.
    """
    weight = F.col(star.WEIGHT) if star.WEIGHT in transactions.columns else F.lit(1)
    barcode_totals = (
        star.filter_not_null(star.filter_sold_lines(transactions), "purchase_date")
        .groupBy(truncate_to_month("purchase_date").alias("purchase_month"), "barcode")
        .agg(
            F.sum(weight).alias("lines"),
            F.sum(F.col("final_sale") * weight).alias("sales"),
        )
    )
    return (
        star.join_totals_to_products(
            barcode_totals, star.filter_not_null(products, "brand"), "brand"
        )
        .groupBy(_SUMMARY_KEY)
        .agg(
            star.weighted_sum("lines").alias("line_count"),
            or_zero(star.weighted_sum("sales")).alias("total_sales"),
        )
    )


@scratch_scope()
def refresh_brand_sales(
    summary: Table, history: Table, delivery: Delivery, products: DataFrame
) -> None:
    """Idempotently apply a delivery to a summary partitioned by purchase month.

    Must run before the merge, because the lines being replaced are looked up in `history`. Raises
    `ValueError` if the history and the summary have different applied deliveries.
    """
    if delivery.is_in(summary):
        return
    if get_applied_delivery_ids(history) != get_applied_delivery_ids(summary):
        raise ValueError(
            "The history is not the one that the summary was made from. Refresh before merging."
        )
    incoming = materialize(delivery.items())
    by_sign = {-1: _resent_lines(IndexedHistory.open(history), incoming), 1: incoming}
    lines = union_all(
        df.select(*_SUMMARISED_COLUMNS, F.lit(sign).alias(star.WEIGHT))
        for sign, df in by_sign.items()
    )
    add_to_summary(
        summary, monthly_brand_sales(lines, products), delivery.entry_for(summary)
    )


def add_to_summary(summary: Table, deltas: DataFrame, metadata: CommitMetadata) -> None:
    """Apply signed deltas to the affected month partitions and drop groups with no remaining lines."""
    deltas = materialize(deltas)
    months = collect_month_partitions(deltas, "purchase_month")
    refreshed = (
        summary.read(months)
        .unionByName(deltas)
        .groupBy(_SUMMARY_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_sales").alias("total_sales"),
        )
        .where(F.col("line_count") > 0)
    )
    summary.replace_partitions(
        refreshed, month_partition("purchase_month"), months, metadata
    )


def _resent_lines(history: IndexedHistory, incoming: DataFrame) -> DataFrame:
    return history.lines_with(history.candidates(incoming.select("receipt_id")))


@job
def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into a copy of the history, inserting new receipts and replacing resent ones."""
    data = DataFolder(spark, data_dir)
    history, delivery, rejects = create_working_copy(
        data.transactions, data, TRANSACTIONS, IndexedHistory.create
    )
    apply_transaction_delivery(history, delivery, rejects)
    return with_latest_outcomes(history)


@job
def locate_resent_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the existing receipts that merging the delivery would replace, with their scan months."""
    data = DataFolder(spark, data_dir)
    history, delivery, _ = create_working_copy(
        data.transactions, data, TRANSACTIONS, IndexedHistory.create
    )
    return resent_receipts(history, delivery)


@job
def refresh_monthly_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly brand summary, apply the delivery, and return sales before and after the refresh."""
    data = DataFolder(spark, data_dir)
    summary = Table(spark, scratch_folder(spark))
    history, delivery, _ = create_working_copy(
        data.transactions, data, TRANSACTIONS, IndexedHistory.create
    )
    summary.replace(
        monthly_brand_sales(data.transactions, data.products),
        month_partition("purchase_month"),
    )
    previous = summary.read().select(
        *_SUMMARY_KEY, as_double("total_sales").alias("previous_sales")
    )
    refresh_brand_sales(summary, history, delivery, data.products)
    return (
        summary.read()
        .withColumn("total_sales", as_double("total_sales"))
        .join(previous, _SUMMARY_KEY, "left")
    )
