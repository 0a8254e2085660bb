"""Streaming ingestion jobs that clean and reconcile incoming transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.jobs import job
from tillroll.operators.cleaning import (
    raw_columns,
    clean,
    inspect_cells,
    drop_null_entities,
)
from tillroll.operators.reconcile import reconcile_items
from tillroll.scratch import materialize, scratch_folder
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.table import Table
from tillroll.specs import LINE_NO, TRANSACTIONS
from tillroll.streaming.feed import MicroBatch, FileFeed, batch_token, replay


def start_distinct_ingest(
    feed: FileFeed, records_table: Table, rejects_table: Table
) -> StreamingQuery:
    """Append cleaned rows to `records_table`, dropping duplicates regardless of how late they arrive.

    Rows missing a receipt ID or scan time go to `rejects_table` with their raw values. The feed is read
    and cleaned only once.
    """
    is_incomplete = F.isnull("receipt_id") | F.isnull("scan_date")
    # `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    # combines them before the shuffle. A row is new if it has only appeared in the current batch.
    new_rows = (
        inspect_cells(feed.read(TRANSACTIONS.delivery_schema), TRANSACTIONS)
        .select(
            *TRANSACTIONS.columns,
            F.when(is_incomplete, F.struct(raw_columns(TRANSACTIONS))).alias(
                "rejected"
            ),
        )
        .withColumn("batch", batch_token(feed.spark))
        .groupBy(*TRANSACTIONS.columns, "rejected")
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .where("is_new")
    )

    def append_batch(batch: MicroBatch) -> None:
        batch_df = materialize(batch.rows)
        if not batch.is_in(rejects_table):
            rejects_table.append(
                batch_df.where(F.isnotnull("rejected")).select("rejected.*"),
                notes=batch.notes,
            )
        records_table.append(
            batch_df.where(F.isnull("rejected")).select(TRANSACTIONS.columns),
            notes=batch.notes,
        )

    return feed.start(new_rows, records_table, append_batch)


def get_item_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of reconciled receipt items at `location`."""
    return KeyedTable(Table(spark, location), TRANSACTIONS.item_key)


def start_item_reconciliation(
    feed: FileFeed, items_table: KeyedTable
) -> StreamingQuery:
    """Maintain one reconciled row per receipt item by upserting the items changed in each micro-batch.

    The state per item is the same as in batch reconciliation: its min/max values and its last row. State
    size per item is therefore constant, and the result is independent of batch boundaries and arrival order.
    """
    cleaned_rows = drop_null_entities(
        clean(feed.read(TRANSACTIONS.delivery_schema), TRANSACTIONS), TRANSACTIONS
    )
    changed_items = reconcile_items(cleaned_rows, TRANSACTIONS).drop(LINE_NO)
    return feed.start(
        changed_items,
        items_table.table,
        lambda batch: items_table.upsert(batch.rows, batch.notes),
    )


@job
def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw transactions as a stream, with restarts, and return the cleaned, deduplicated rows."""
    scratch_dir = scratch_folder(spark)
    records_table = Table(spark, f"{scratch_dir}/transactions")
    rejects_table = Table(spark, f"{scratch_dir}/rejects")
    for feed in replay(DataFolder(spark, data_dir).export(TRANSACTIONS)):
        start_distinct_ingest(feed, records_table, rejects_table).awaitTermination()
    return records_table.read()


@job
def stream_reconcile_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw transactions as a stream, with restarts, and return the reconciled receipt items."""
    items_table = get_item_table(spark, f"{scratch_folder(spark)}/items")
    for feed in replay(DataFolder(spark, data_dir).export(TRANSACTIONS)):
        start_item_reconciliation(feed, items_table).awaitTermination()
    return items_table.read()
