"""Brand switching within each category: transition counts and steady-state preference scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.measures import ratio, record
from tillroll.jobs import job
from tillroll.operators.random_walk import pagerank
from tillroll.operators.skew import with_group_totals
from tillroll.plans import star
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder


def primary_brand_transitions(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per transition between a user's successive months with purchases in a `category_2`.

    `from_brand` and `to_brand` are the user's top brands by units in the two months.
    Each window partition has one row per month, regardless of the user's purchase volume.
    """
    lines = star.filter_not_null(
        star.filter_sold_lines(transactions), "user_id", "purchase_date"
    ).select(
        "barcode",
        "user_id",
        "final_quantity",
        truncate_to_month("purchase_date").alias("month"),
    )
    partition_cols = ["user_id", "category_2"]
    transitions = (
        star.join_markets(lines, products)
        .groupBy(*partition_cols, "month", "brand")
        .agg(star.weighted_sum("final_quantity").alias("units"))
        .groupBy(*partition_cols, "month")
        .agg(F.min_by("brand", F.struct(-F.col("units"), "brand")).alias("to_brand"))
        .withColumn(
            "from_brand",
            F.lag("to_brand").over(Window.partitionBy(partition_cols).orderBy("month")),
        )
    )
    return star.filter_not_null(transitions, "from_brand")


def transition_counts(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the transition count, user count and outgoing share for each brand pair, including self-transitions."""
    pairs = (
        primary_brand_transitions(transactions, products)
        .groupBy("category_2", "from_brand", "to_brand")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    pairs = with_group_totals(
        pairs, ["category_2", "from_brand"], leaving=F.sum("transitions")
    )
    return pairs.withColumn("transition_share", ratio("transitions", "leaving")).drop(
        "leaving"
    )


def preference_scores(
    transactions: DataFrame, products: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Return each brand's incoming and outgoing switch counts and its PageRank in its category's switching graph."""
    edges = materialize(
        primary_brand_transitions(transactions, products)
        .where(F.col("from_brand") != F.col("to_brand"))
        .groupBy("category_2", "from_brand", "to_brand")
        .count()
        .toDF("graph", "source", "target", "weight")
    )
    endpoints = F.array(
        record(node=F.col("target"), gained=F.col("weight"), lost=0),
        record(node=F.col("source"), gained=0, lost=F.col("weight")),
    )
    return (
        edges.select("graph", F.inline(endpoints))
        .groupBy("graph", "node")
        .agg(F.sum("gained").alias("switches_in"), F.sum("lost").alias("switches_out"))
        .join(pagerank(edges, damping), ["graph", "node"])
        .withColumnsRenamed({"graph": "category_2", "node": "brand"})
    )


@job
def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-to-month brand retention and switching counts within each category."""
    data = DataFolder(spark, data_dir)
    return transition_counts(data.transactions, data.products)


@job
def brand_preference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each category's brands by PageRank over the brand switching graph."""
    data = DataFolder(spark, data_dir)
    return preference_scores(data.transactions, data.products)
