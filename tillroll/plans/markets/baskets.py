"""Market basket analysis of brands that are frequently bought together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import job
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.plans import star
from tillroll.sources.data_folder import DataFolder

MIN_SUPPORT = Fraction(1, 5000)


def brands_bought_together(
    transactions: DataFrame,
    products: DataFrame,
    max_size: int = 4,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = 3,
) -> DataFrame:
    """Return frequent itemsets of two to `max_size` brands across receipts, as `brand_1`, `brand_2` and so on."""
    lines = star.filter_not_null(
        star.filter_sold_lines(transactions), "receipt_id"
    ).select(F.col("receipt_id").alias("basket"), "barcode")
    basket_items = star.join_products(
        lines, star.filter_not_null(products, "brand"), F.col("brand").alias("item")
    )
    return frequent_itemsets(basket_items, max_size, min_support, min_baskets).select(
        *[
            F.get("items", index).alias(f"brand_{index + 1}")
            for index in range(max_size)
        ],
        "baskets",
        "support",
        "lift",
    )


@job
def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four brands that frequently appear on the same receipt, with their support and lift."""
    data = DataFolder(spark, data_dir)
    return brands_bought_together(data.transactions, data.products)
