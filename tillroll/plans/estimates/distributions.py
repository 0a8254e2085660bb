"""Single-pass approximate quantiles and heavy hitters, without shuffling transaction lines."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio, record
from tillroll.jobs import job
from tillroll.operators.skew import skew_join
from tillroll.plans import star
from tillroll.sources.data_folder import DataFolder

# Partial sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 512


def unit_price_quantiles(
    transactions: DataFrame,
    products: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate unit price percentiles per subcategory, with a relative rank error of at most `rank_error`."""
    lines = star.filter_paid_lines(transactions).select(
        "barcode", ratio("final_sale", "final_quantity").alias("price")
    )
    quantiles = F.percentile_approx(
        "price", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    return (
        skew_join(
            lines,
            star.filter_not_null(products, "category_2").select(
                "barcode", "category_2"
            ),
            "barcode",
        )
        .groupBy("category_2")
        .agg(F.count("*").alias("line_count"), quantiles.alias("prices"))
        .select(
            "category_2",
            "line_count",
            *[F.col("prices")[i].alias(f"p{p}") for i, p in enumerate(percents)],
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values that occur in at least `min_share` of a column's non-null rows.

    Each task keeps a frequent-items sketch per column. A sketch of size `m` has a count error of at most
    3.5 / `m` of the rows, which is kept under a quarter of `min_share`. The cutoff is three quarters of
    `min_share`, so the result may include false positives with a share as low as half of `min_share`.
    """
    sketch_size = F.lit(2 ** math.ceil(math.log2(4 * 3.5 / min_share)))
    max_candidates = F.lit(math.ceil(2 / min_share))
    column_values = F.array(
        *[
            record(column_name=name, value=F.col(name).cast("string"))
            for name in columns
        ]
    )
    sketch = F.call_function("approx_top_k_accumulate", F.col("value"), sketch_size)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    )
    column_sketches = (
        star.filter_not_null(rows.select(F.inline(column_values)), "value")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_candidates
    )
    return (
        column_sketches.select(
            "column_name",
            "rows",
            F.inline(estimates).alias("key_value", "approx_lines"),
        )
        .where(F.col("approx_lines") >= 0.75 * min_share * F.col("rows"))
        .drop("rows")
    )


@job
def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of unit prices in each subcategory."""
    data = DataFolder(spark, data_dir)
    return unit_price_quantiles(data.transactions, data.products)


@job
def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, barcodes and stores that each account for at least 1% of lines and could skew a report."""
    return find_heavy_hitters(
        DataFolder(spark, data_dir).transactions, ("user_id", "barcode", "store_name")
    )
