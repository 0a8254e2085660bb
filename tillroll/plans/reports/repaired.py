"""Reports on data repaired by entity resolution and deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import real_brand
from tillroll.functions.measures import as_double, percent_change
from tillroll.jobs import job
from tillroll.operators.ranking import with_place
from tillroll.operators.skew import skew_join
from tillroll.plans import star
from tillroll.plans.matching.accounts import suggest_id_repairs
from tillroll.plans.matching.catalog import brand_clusters
from tillroll.plans.matching.receipts import find_duplicate_receipts
from tillroll.plans.matching.stores import resolve_retailers
from tillroll.plans.reports.top_brands import established_brand_sales
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.data_folder import DataFolder

# Avoid false duplicates: different shoppers often buy the same one or two items at the same store on the same day.
MIN_DISTINCTIVE_ITEMS = 3


def repair_transactions(
    transactions: DataFrame,
    users: DataFrame,
    min_telling_items: int = MIN_DISTINCTIVE_ITEMS,
) -> DataFrame:
    """Drop line items from rescanned receipts and correct mistyped user IDs that have an unambiguous match.

    A receipt with identical content counts as a rescan only if the same user scanned both receipts or it has at
    least `min_telling_items` items.
    """
    is_rescan = F.col("same_user") | (F.col("item_count") >= min_telling_items)
    duplicate_ids = materialize(
        find_duplicate_receipts(transactions).where(is_rescan).select("receipt_id")
    )
    id_repairs = materialize(
        star.filter_not_null(
            suggest_id_repairs(transactions, users), "repaired_id"
        ).select("user_id", "repaired_id")
    )
    deduplicated = skew_join(transactions, duplicate_ids, "receipt_id", "left_anti")
    repaired = skew_join(
        deduplicated, id_repairs, "user_id", "left", probe=transactions
    )
    return repaired.withColumn("user_id", F.coalesce("repaired_id", "user_id")).select(
        transactions.columns
    )


def repair_products(products: DataFrame) -> DataFrame:
    """Canonicalize brand names and replace the placeholder brand with null."""
    brand_mapping = materialize(
        brand_clusters(products).select("brand", "canonical_brand")
    )
    repaired = skew_join(products, brand_mapping, "brand", "left").withColumn(
        "brand", real_brand("canonical_brand")
    )
    return repaired.select(products.columns)


def rank_brands_after_repairs(
    transactions: DataFrame,
    users: DataFrame,
    products: DataFrame,
    min_telling_items: int = MIN_DISTINCTIVE_ITEMS,
) -> DataFrame:
    """Rank brands by sales among established accounts after repairs, with unrepaired sales for comparison."""
    repair_tasks = [
        partial(repair_transactions, transactions, users, min_telling_items),
        partial(repair_products, products),
    ]
    repaired_transactions, repaired_products = run_concurrently(
        users.sparkSession, repair_tasks
    )
    before = established_brand_sales(transactions, users, products).toDF(
        "brand", "unrepaired_sales"
    )
    after = with_place(
        established_brand_sales(repaired_transactions, users, repaired_products),
        [F.desc("total_sales"), "brand"],
    )
    return after.join(before, "brand", "left").select(
        "place",
        "brand",
        as_double("total_sales"),
        as_double("unrepaired_sales"),
        percent_change("unrepaired_sales", "total_sales").alias("change_percent"),
    )


def aggregate_sales_by_retailer(transactions: DataFrame) -> DataFrame:
    """Return each retailer's total sales and counts of sold line items, receipts, buyers and store name variants."""
    retailers = materialize(
        resolve_retailers(transactions).select("store_name", "retailer")
    )
    lines = star.filter_sold_lines(transactions).select(
        "store_name", "receipt_id", "user_id", "final_sale"
    )
    return (
        skew_join(lines, retailers, "store_name", "left")
        .groupBy("retailer")
        .agg(
            F.count_distinct("store_name").alias("store_names"),
            F.count("*").alias("line_count"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.count_distinct("user_id").alias("buyers"),
            as_double(F.sum("final_sale")).alias("total_sales"),
        )
    )


@job
def repaired_brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands after correcting user IDs and brand names and removing rescans, to show the impact of these errors."""
    data = DataFolder(spark, data_dir)
    return rank_brands_after_repairs(data.transactions, data.users, data.products)


@job
def retailer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored sales by retailer instead of scanned store name. Line items without a store share one row."""
    return aggregate_sales_by_retailer(DataFolder(spark, data_dir).transactions)
