"""Approximate distinct buyer counts using theta sketches, which can be persisted, unioned and intersected.

A sketch keeps the 4,096 smallest user hashes: at most 32 KB, exact for small audiences and within
about 1.6% (one standard error) for large ones. Duplicates and row order do not affect it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import job
from tillroll.operators.ranking import top_k
from tillroll.plans import star
from tillroll.scratch import scratch_folder
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table

LOG2_SKETCH_SIZE = 12


def quarterly_audiences(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Build an `audience` sketch per `brand` for each `year` and `quarter` of the scan date."""
    lines = star.filter_not_null(
        star.filter_sold_lines(transactions), "user_id", "scan_date"
    ).select(
        "barcode",
        _buyer_key(),
        F.year("scan_date").alias("year"),
        F.quarter("scan_date").alias("quarter"),
    )
    branded_lines = star.join_products(
        lines, star.filter_not_null(products, "brand"), "brand"
    )
    return branded_lines.groupBy("brand", "year", "quarter").agg(_audience_sketch())


def estimate_reach_by_period(audiences: DataFrame) -> DataFrame:
    """Estimate each brand's distinct buyers per quarter, per year and over `all` time from quarterly sketches.

    A quarter may have several sketches, so sketches from new deliveries can simply be appended.
    """
    periods = F.array(
        F.format_string("%04d-Q%d", "year", "quarter"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        audiences.withColumn("period_name", F.explode(periods))
        .groupBy("brand", "period_name")
        .agg(
            F.theta_sketch_estimate(
                F.theta_union_agg("audience", LOG2_SKETCH_SIZE)
            ).alias("approx_buyers")
        )
    )


def estimate_top_brand_overlaps(
    transactions: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of a category's `top_n` brands by line count.

    Only sketches are compared, and only a fixed number of them per category.
    """
    lines = star.filter_not_null(
        star.filter_sold_lines(transactions), "user_id"
    ).select("barcode", _buyer_key())
    brands = star.join_markets(lines, products).groupBy("category_2", "brand")
    brands = brands.agg(F.sum(star.WEIGHT).alias("lines"), _audience_sketch())
    top_brands = (
        top_k(brands, [F.desc("lines"), "brand"], top_n, ["category_2"])
        .groupBy("category_2")
        .agg(
            F.sort_array(F.collect_list(F.struct("brand", "audience"))).alias("leaders")
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.audience", "b.audience", LOG2_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.audience", "b.audience")
    )
    return (
        top_brands.select("*", F.posexplode("leaders").alias("position", "a"))
        .withColumn("b", F.explode(F.slice("leaders", F.col("position") + 2, top_n)))
        .select(
            "category_2",
            F.col("a.brand").alias("brand_a"),
            F.col("b.brand").alias("brand_b"),
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )
    )


def _buyer_key() -> Column:
    """Hash the user id to reduce shuffle size, and because sketches ignore empty strings."""
    return F.xxhash64("user_id").alias("buyer")


def _audience_sketch() -> Column:
    return F.theta_sketch_agg("buyer", LOG2_SKETCH_SIZE).alias("audience")


@job
def approx_brand_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save quarterly buyer sketches per brand, and use them to estimate quarterly, yearly and all-time reach."""
    data = DataFolder(spark, data_dir)
    sketches = Table(spark, f"{work_dir or scratch_folder(spark)}/quarterly_audiences")
    sketches.replace(quarterly_audiences(data.transactions, data.products))
    return estimate_reach_by_period(sketches.read())


@job
def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise buyer overlap of the top ten brands in each category."""
    data = DataFolder(spark, data_dir)
    return estimate_top_brand_overlaps(data.transactions, data.products)
