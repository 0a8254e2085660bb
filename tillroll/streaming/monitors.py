"""Running totals over streaming scans. Each micro-batch is aggregated separately and merged into a totals table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.cells import trim_whitespace
from tillroll.functions.dates import truncate_to_hour, truncate_to_month
from tillroll.functions.measures import as_double, named, or_zero, sum_where
from tillroll.jobs import job
from tillroll.operators.cleaning import inspect_cells
from tillroll.operators.ranking import top_k
from tillroll.plans import star
from tillroll.plans.reports.top_brands import established_brand_sales
from tillroll.scratch import materialize, scratch_folder
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table, month_partition, collect_month_partitions
from tillroll.specs import TRANSACTIONS
from tillroll.streaming.feed import MicroBatch, FileFeed, replay


def hourly_defects(raw_transactions: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Count total rows and defects per scan hour: quantity spelled "zero", missing sale or barcode, unknown user."""
    count_exprs = {
        "row_count": F.count("*"),
        "word_zero_rows": F.count_if(trim_whitespace("final_quantity_raw") == "zero"),
        "no_sale_rows": F.count_if(F.isnull("final_sale")),
        "no_barcode_rows": F.count_if(F.isnull("barcode")),
    }
    known_users = user_ids.withColumn("known", F.lit(True))
    # Pre-aggregate to one row per user and hour so that high-volume users don't skew the join.
    return (
        inspect_cells(raw_transactions, TRANSACTIONS)
        .groupBy(truncate_to_hour("scan_date").alias("scan_hour"), "user_id")
        .agg(*named(count_exprs))
        .join(known_users, "user_id", "left")
        .groupBy("scan_hour")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            or_zero(sum_where(F.isnull("known"), "row_count")).alias(
                "unknown_user_rows"
            ),
        )
    )


def start_quality_monitor(
    feed: FileFeed, users: DataFrame, defects_table: Table
) -> StreamingQuery:
    """Maintain running `hourly_defects` counts in `defects_table`. Late rows count toward their scan hour."""
    user_ids = materialize(star.accounts(users).select("user_id"))

    def process_batch(batch: MicroBatch) -> None:
        defects_table.replace(
            _add_increments_to_totals(
                hourly_defects(batch.rows, user_ids), defects_table, ["scan_hour"]
            ),
            notes=batch.notes,
        )

    return feed.start(
        feed.read(TRANSACTIONS.delivery_schema), defects_table, process_batch
    )


def start_brand_ranking(
    feed: FileFeed,
    users: DataFrame,
    products: DataFrame,
    totals_table: Table,
    ranking_table: Table,
    k: int = 5,
) -> StreamingQuery:
    """Maintain each month's top `k` brands by sales among established accounts in `ranking_table`.

    `totals_table` stores sales for every brand, since late data can move any brand into the top `k`. Each
    micro-batch reads and rewrites totals only for the months it contains.
    """
    users, products = star.prepare_dimension(
        users, "id", "created_date"
    ), star.prepare_dimension(products, "barcode", "brand")

    def process_batch(batch: MicroBatch) -> None:
        batch_sales = materialize(
            established_brand_sales(
                batch.rows, users, products, scan_month=truncate_to_month("scan_date")
            )
        )
        affected_months = collect_month_partitions(batch_sales, "scan_month")
        partition_col = month_partition("scan_month")
        if not batch.is_in(totals_table):
            updated_totals = _add_increments_to_totals(
                batch_sales, totals_table, ["scan_month", "brand"], affected_months
            )
            totals_table.replace_partitions(
                updated_totals, partition_col, affected_months, batch.notes
            )
        top_brands = top_k(
            totals_table.read(affected_months),
            [F.desc("total_sales"), "brand"],
            k,
            ["scan_month"],
        )
        top_brands = top_brands.select(
            "scan_month", "place", "brand", as_double("total_sales")
        )
        if ranking_table.exists():
            top_brands = top_brands.unionByName(
                ranking_table.read().where(~partition_col.isin(affected_months))
            )
        ranking_table.replace(top_brands, notes=batch.notes)

    return feed.start(feed.read(TRANSACTIONS.schema), ranking_table, process_batch)


def _add_increments_to_totals(
    increments: DataFrame,
    totals_table: Table,
    key_cols: Sequence[str],
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return the per-key sum of `increments` and the stored totals, reading only `months` if given."""
    if not totals_table.exists():
        return increments
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.columns if name not in key_cols
    ]
    return (
        increments.unionByName(totals_table.read(months))
        .groupBy(*key_cols)
        .agg(*sum_exprs)
    )


@job
def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw transactions as a stream, with restarts, and return defect counts per scan hour."""
    data = DataFolder(spark, data_dir)
    defects_table = Table(spark, f"{scratch_folder(spark)}/hourly_defects")
    for feed in replay(data.export(TRANSACTIONS)):
        start_quality_monitor(feed, data.users, defects_table).awaitTermination()
    return defects_table.read()


@job
def stream_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay transaction history, with restarts, and return the monthly top five brands among established accounts."""
    data = DataFolder(spark, data_dir)
    scratch_dir = scratch_folder(spark)
    totals_table = Table(spark, f"{scratch_dir}/brand_totals")
    ranking_table = Table(spark, f"{scratch_dir}/brand_ranking")
    for feed in replay(data.transactions):
        start_brand_ranking(
            feed, data.users, data.products, totals_table, ranking_table
        ).awaitTermination()
    return ranking_table.read()
