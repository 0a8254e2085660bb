"""Duplicate profiling for a delivery: counts, types, sources and impact on sales."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_week
from tillroll.functions.labels import concat_matching_names
from tillroll.functions.measures import as_double, or_zero, percent, ratio, sum_where
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.cleaning import drop_null_entities
from tillroll.operators.reconcile import (
    column_conflicts,
    reconcile_entities,
    reconcile_items,
)
from tillroll.operators.skew import with_group_totals
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import PRODUCTS, TABLES, TRANSACTIONS, TableSpec


def count_entities_by_group_size(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a histogram of the number of cleaned rows per entity."""
    group_sizes = (
        drop_null_entities(df, spec)
        .groupBy(spec.entity)
        .agg(F.count("*").alias("group_size"))
    )
    return group_sizes.groupBy(F.lit(spec.name).alias("table_name"), "group_size").agg(
        F.count("*").alias("key_count"), F.sum("group_size").alias("row_count")
    )


def classify_duplicate_groups(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count duplicated items by class (`exact`, `mergeable` or `conflicting`) and by conflicting columns."""
    value_columns = [name for name in spec.columns if name not in spec.item_key]
    duplicate_groups = (
        drop_null_entities(df, spec)
        .groupBy(spec.item_key)
        .agg(
            F.count("*").alias("copies"),
            concat_matching_names(
                {name: column_conflicts(name) for name in value_columns}
            ).alias("conflicting_columns"),
            reduce(
                and_, [F.count(name).isin(0, F.count("*")) for name in value_columns]
            ).alias("same_gaps"),
        )
        .where(F.col("copies") > 1)
    )
    group_class = (
        F.when(F.col("conflicting_columns") != "", "conflicting")
        .when(F.col("same_gaps"), "exact")
        .otherwise("mergeable")
    )
    return duplicate_groups.groupBy(
        F.lit(spec.name).alias("table_name"),
        group_class.alias("group_class"),
        "conflicting_columns",
    ).agg(F.count("*").alias("group_count"), F.sum("copies").alias("row_count"))


def compute_sales_bias(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compare brand sales in cleaned deliveries: raw, deduplicated by item, and deduplicated by receipt (as loaded)."""
    transactions = materialize(transactions)
    versions = {
        "raw_sales": transactions,
        "item_sales": reconcile_items(transactions, TRANSACTIONS),
        "receipt_sales": reconcile_entities(transactions, TRANSACTIONS),
    }
    by_barcode = (
        union_all(
            df.select("barcode", "final_sale", F.lit(name).alias("version"))
            for name, df in versions.items()
        )
        .groupBy("barcode")
        .agg(
            *[
                sum_where(F.col("version") == name, "final_sale").alias(name)
                for name in versions
            ]
        )
    )
    by_brand = (
        by_barcode.join(reconcile_entities(products, PRODUCTS), "barcode", "left")
        .groupBy("brand")
        .agg(*[or_zero(F.sum(name)).alias(name) for name in versions])
    )
    raw_sales, item_sales, receipt_sales = map(F.col, versions)
    return by_brand.select(
        "brand",
        *map(as_double, versions),
        percent(raw_sales - item_sales, item_sales).alias("raw_excess_percent"),
        percent(item_sales - receipt_sales, item_sales).alias("receipt_loss_percent"),
    )


def count_duplicates_by_store_and_week(transactions: DataFrame) -> DataFrame:
    """Count redundant cleaned rows per store and scan week, alongside the week's overall duplicate rate."""
    group_keys = ["store_name", "scan_week"]
    counts = (
        drop_null_entities(transactions, TRANSACTIONS)
        .withColumn("scan_week", truncate_to_week("scan_date"))
        .groupBy(*group_keys, "receipt_id", "barcode")
        .agg(F.count("*").alias("row_count"))
        .groupBy(*group_keys, "receipt_id")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("item_count"))
        .groupBy(*group_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("receipts"),
            F.sum("item_count").alias("item_count"),
        )
        .withColumn("surplus_rows", F.col("row_count") - F.col("item_count"))
        .withColumn("surplus_share", ratio("surplus_rows", "row_count"))
    )
    return with_group_totals(
        counts,
        ["scan_week"],
        week_surplus_share=ratio(F.sum("surplus_rows"), F.sum("row_count")),
    )


@job
def duplicate_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts, accounts and barcodes by the number of times they appear in the delivery."""
    data = DataFolder(spark, data_dir)
    return union_all(
        count_entities_by_group_size(data.cleaned(spec), spec) for spec in TABLES
    )


@job
def duplicate_conflict_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicate groups can be merged losslessly and which columns conflict in the rest."""
    data = DataFolder(spark, data_dir)
    return union_all(
        classify_duplicate_groups(data.cleaned(spec), spec) for spec in TABLES
    )


@job
def duplicate_sales_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per brand how much duplicates inflate sales and how much is lost by keeping one row per receipt."""
    data = DataFolder(spark, data_dir)
    return compute_sales_bias(data.cleaned(TRANSACTIONS), data.cleaned(PRODUCTS))


@job
def duplication_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores and weeks for which the source system sends duplicate rows."""
    return count_duplicates_by_store_and_week(
        DataFolder(spark, data_dir).cleaned(TRANSACTIONS)
    )
