"""Category metrics: top brands, price indices and sales rollups over the category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_day
from tillroll.functions.measures import as_double, or_zero, ratio
from tillroll.jobs import job
from tillroll.operators.ranking import top_k
from tillroll.operators.skew import skew_join, with_group_totals
from tillroll.plans import star
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder

TREE_LEVELS = ("category_1", "category_2", "category_3")


def market_leaders(
    transactions: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top `k` brands by sales in each `category_2`, with their market shares.

    `concentration` is the Herfindahl index: the sum of the squared shares of all the category's brands.
    """
    lines = star.filter_not_null(
        star.filter_sold_lines(transactions), "final_sale"
    ).select("barcode", "user_id", "final_sale")
    brands = (
        star.join_markets(lines, products)
        .groupBy("category_2", "brand")
        .agg(
            star.weighted_sum("final_sale").alias("total_sales"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    brands = with_group_totals(
        brands,
        ["category_2"],
        market=F.sum("total_sales"),
        squares=F.sum(as_double("total_sales") ** 2),
    )
    return top_k(brands, [F.desc("total_sales"), "brand"], k, ["category_2"]).select(
        "category_2",
        "place",
        "brand",
        as_double("total_sales"),
        "buyers",
        ratio("total_sales", "market").alias("sales_share"),
        ratio("squares", as_double("market") ** 2).alias("concentration"),
    )


def price_and_loyalty(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's unit price relative to its category and the share of its buyers who bought on multiple days."""
    lines = star.filter_paid_lines(transactions).select(
        "barcode",
        "user_id",
        "final_quantity",
        "final_sale",
        truncate_to_day("purchase_date").alias("day"),
    )
    brands = (
        star.join_markets(lines, products)
        .groupBy("category_2", "brand", "user_id")
        .agg(
            star.weighted_sum("final_sale").alias("sales"),
            star.weighted_sum("final_quantity").alias("units"),
            (F.min("day") < F.max("day")).alias("came_back"),
        )
        .groupBy("category_2", "brand")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("units").alias("units"),
            F.count("user_id").alias("buyers"),
            F.count(F.when(F.col("came_back"), F.col("user_id"))).alias(
                "repeat_buyers"
            ),
        )
    )
    unit_price = ratio("sales", "units")
    return with_group_totals(
        brands, ["category_2"], market_price=ratio(F.sum("sales"), F.sum("units"))
    ).select(
        "category_2",
        "brand",
        unit_price.alias("sales_per_unit"),
        ratio(unit_price, "market_price").alias("price_index"),
        "buyers",
        "repeat_buyers",
        ratio("repeat_buyers", "buyers").alias("repeat_rate"),
    )


def sales_tree(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up lines, receipts, buyers and sales to each category node, with its share of its parent's sales.

    `depth` 0 is the grand total. `depth` also distinguishes a subtotal from a node whose category is null.
    """
    lines = star.filter_sold_lines(transactions).select(
        "barcode", "receipt_id", "user_id", "final_sale"
    )
    leaves = materialize(
        star.join_products(lines, products, *TREE_LEVELS)
        .groupBy(*TREE_LEVELS, "receipt_id", "user_id")
        .agg(
            F.sum(star.WEIGHT).alias("line_count"),
            star.weighted_sum("final_sale").alias("total_sales"),
        )
    )
    # Pre-aggregate each measure as far as possible before exploding it to the ancestor levels.
    leaf_totals = leaves.groupBy(*TREE_LEVELS).agg(
        *[F.sum(name).alias(name) for name in ("line_count", "total_sales")]
    )
    partial_aggs = _explode_rollup_levels(leaf_totals)
    for column, name in (("receipt_id", "receipts"), ("user_id", "buyers")):
        ids_by_node = _explode_rollup_levels(
            leaves.select(*TREE_LEVELS, column).distinct()
        )
        counts = ids_by_node.groupBy("depth", *TREE_LEVELS).agg(
            F.count_distinct(column).alias(name)
        )
        partial_aggs = partial_aggs.unionByName(counts, allowMissingColumns=True)
    measures = [
        or_zero(F.sum(name)).alias(name)
        for name in ("line_count", "receipts", "buyers", "total_sales")
    ]
    nodes = materialize(partial_aggs.groupBy("depth", *TREE_LEVELS).agg(*measures))

    path = F.array(*TREE_LEVELS)
    depth = F.col("depth")
    parents = nodes.where(depth < len(TREE_LEVELS)).select(
        F.slice(path, 1, depth).alias("parent"),
        F.col("total_sales").alias("parent_sales"),
    )
    children = nodes.withColumn(
        "parent", F.when(depth > 0, F.slice(path, 1, depth - 1))
    )
    return skew_join(children, parents, "parent", "left").select(
        "depth",
        *TREE_LEVELS,
        "line_count",
        "receipts",
        "buyers",
        as_double("total_sales"),
        ratio("total_sales", "parent_sales").alias("parent_share"),
    )


def _explode_rollup_levels(leaves: DataFrame) -> DataFrame:
    """Explode each row into one row for its leaf category and one for each ancestor."""
    exploded = leaves.withColumn(
        "depth", F.explode(F.lit(list(range(len(TREE_LEVELS) + 1))))
    )
    return exploded.withColumns(
        {
            name: F.when(F.col("depth") > n, F.col(name))
            for n, name in enumerate(TREE_LEVELS)
        }
    )


@job
def category_brand_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three brands in each `category_2`, with market shares and category concentration."""
    data = DataFolder(spark, data_dir)
    return market_leaders(data.transactions, data.products)


@job
def brand_repeat_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's price premium and repeat rate, to distinguish brand loyalty from low pricing."""
    data = DataFolder(spark, data_dir)
    return price_and_loyalty(data.transactions, data.products)


@job
def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, receipts and buyers at every level of the category hierarchy."""
    data = DataFolder(spark, data_dir)
    return sales_tree(data.transactions, data.products)
