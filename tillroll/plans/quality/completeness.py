"""Completeness profiles of the stored tables: null values, orphan user and product keys, and missing brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import real_brand
from tillroll.functions.measures import (
    as_double,
    or_zero,
    percent,
    ratio,
    record,
    sum_where,
)
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.ranking import with_running_totals
from tillroll.plans import star
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import TABLES


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Compute the null count and null rate of each column in a single pass."""
    column_stats = [
        record(
            table_name=table_name,
            column_name=name,
            row_count=F.count("*"),
            null_count=F.count_if(F.col(name).isNull()),
        )
        for name in df.columns
    ]
    counts = df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
    return counts.withColumn("null_share", ratio("null_count", "row_count"))


def orphan_counts(
    transactions: DataFrame, key: str, dimension_keys: DataFrame, dimension: str
) -> DataFrame:
    """Return one row counting lines whose `key` is null, orphaned or matched in the single-column `dimension_keys`."""
    dimension_keys = (
        dimension_keys.toDF(key).distinct().withColumn("listed", F.lit(True))
    )
    has_key = F.col(key).isNotNull()
    is_matched = F.col("listed").isNotNull()
    is_orphan = has_key & ~is_matched
    return (
        _aggregate_totals_by_key(transactions, key)
        .join(dimension_keys, key, "left")
        .agg(
            F.lit(dimension).alias("dimension"),
            or_zero(F.sum("line_count")).alias("line_count"),
            or_zero(sum_where(~has_key, "line_count")).alias("null_key_lines"),
            or_zero(sum_where(is_orphan, "line_count")).alias("orphan_lines"),
            or_zero(sum_where(is_matched, "line_count")).alias("matched_lines"),
            F.count(key).alias("distinct_keys"),
            F.count_if(is_orphan).alias("orphan_keys"),
            as_double(sum_where(is_orphan, "total_sales")).alias("orphan_sales"),
        )
    )


def coverage_by_brand_status(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize the full outer join of lines and products, pre-aggregated by barcode to avoid a row-level join."""
    product_counts = products.groupBy(
        "barcode", F.col("brand").isNotNull().alias("branded")
    ).agg(F.count("*").alias(star.WEIGHT))
    coverage = (
        F.when(F.col("line_count").isNull(), "unsold_product")
        .when(F.col("branded"), "branded")
        .when(~F.col("branded"), "no_brand")
        .when(F.col("barcode").isNull(), "no_barcode")
        .otherwise("no_product")
    )
    return (
        _aggregate_totals_by_key(transactions, "barcode")
        .join(product_counts, "barcode", "full")
        .withColumn("coverage", coverage)
        .fillna(1, ["line_count", star.WEIGHT])
        .groupBy("coverage")
        .agg(
            star.weighted_sum("line_count").alias("row_count"),
            F.count_distinct("barcode").alias("barcodes"),
            as_double(star.weighted_sum("total_sales")).alias("total_sales"),
        )
    )


def get_unbranded_barcode_sales(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank sold barcodes without a real brand by descending sales, with their cumulative share of unbranded sales."""
    catalog = products.groupBy("barcode").agg(
        F.bool_or(real_brand().isNotNull()).alias("branded")
    )
    totals = _aggregate_totals_by_key(
        star.filter_paid_lines(transactions), "barcode"
    ).join(catalog, "barcode", "left")
    totals = totals.where(~F.col("branded").eqNullSafe(True))
    ranked = with_running_totals(
        totals,
        [F.desc("total_sales"), "barcode"],
        place=F.lit(1),
        sales=F.col("total_sales"),
    )
    return ranked.select(
        "place",
        "barcode",
        F.col("branded").isNotNull().alias("in_catalog"),
        "line_count",
        as_double("total_sales"),
        percent("sales", "sales_overall").alias("cumulative_percent"),
    )


def _aggregate_totals_by_key(transactions: DataFrame, key: str) -> DataFrame:
    """Aggregate to one row per key so that hot or null keys do not skew the downstream join."""
    return transactions.groupBy(key).agg(
        F.count("*").alias("line_count"), F.sum("final_sale").alias("total_sales")
    )


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the stored tables. Placeholders count as non-null."""
    data = DataFolder(spark, data_dir)
    return union_all(null_counts(data.stored(spec), spec.name) for spec in TABLES)


@job
def orphan_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lines, keys and sales that an inner join to users or products would drop."""
    data = DataFolder(spark, data_dir)
    users = orphan_counts(
        data.transactions, "user_id", data.users.select("id"), "users"
    )
    return users.unionByName(
        orphan_counts(
            data.transactions, "barcode", data.products.select("barcode"), "products"
        )
    )


@job
def brand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales attributable to a brand, unattributable sales by reason, and unsold products."""
    data = DataFolder(spark, data_dir)
    return coverage_by_brand_status(data.transactions, data.products)


@job
def brand_gap_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unbranded barcodes by sales so that curators can prioritize the highest-impact fixes."""
    data = DataFolder(spark, data_dir)
    return get_unbranded_barcode_sales(data.transactions, data.products)
