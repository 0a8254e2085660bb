"""Plausibility checks for stored values that are non-null but inconsistent with each other."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import birthday, truncate_to_day
from tillroll.functions.labels import label_generation
from tillroll.functions.measures import as_double, ratio, record
from tillroll.jobs import job
from tillroll.operators.ranking import lower_medians
from tillroll.operators.skew import skew_join, with_group_totals
from tillroll.plans import star
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder

CATEGORY_LEVELS = ("category_1", "category_2", "category_3", "category_4")

_OTHER_DAYS_PER_YEAR = 364


def find_multi_parent_categories(products: DataFrame) -> DataFrame:
    """Return one row per parent of each multi-parent category, with its row share and a main-parent flag."""
    edges = [
        record(child_level=level, child=F.col(child), parent=F.col(parent))
        for level, (parent, child) in enumerate(pairwise(CATEGORY_LEVELS), start=2)
    ]
    edge_key = ["child_level", "child", "parent"]
    counts = star.filter_not_null(
        products.select(F.inline(F.array(*edges))), *edge_key
    ).groupBy(edge_key)
    counts = with_group_totals(
        counts.agg(F.count("*").alias("product_rows")),
        ["child_level", "child"],
        child_rows=F.sum("product_rows"),
        main_parent=F.min_by("parent", F.struct(-F.col("product_rows"), "parent")),
    )
    return counts.where(F.col("product_rows") < F.col("child_rows")).select(
        *edge_key,
        "product_rows",
        ratio("product_rows", "child_rows").alias("row_share"),
        (F.col("parent") == F.col("main_parent")).alias("is_main"),
    )


def find_timeline_violations(
    transactions: DataFrame, users: DataFrame, min_ages: Sequence[int] = (13, 18)
) -> DataFrame:
    """Return accounts with receipts scanned before signup, purchase or a minimum age, with receipt counts per rule."""
    receipts = (
        star.filter_not_null(transactions, "user_id", "receipt_id")
        .groupBy("user_id", "receipt_id")
        .agg(
            F.min("scan_date").alias("first_scan"),
            F.bool_or(F.col("scan_date") < F.col("purchase_date")).alias(
                "before_purchase"
            ),
        )
    )
    first_scan = F.col("first_scan")
    violations = {
        "before_signup": first_scan < F.col("created_date"),
        "before_purchase": F.col("before_purchase"),
        **{
            f"under_{age}": first_scan < birthday("birth_date", age) for age in min_ages
        },
    }
    return (
        skew_join(receipts, star.accounts(users), "user_id", probe=transactions)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("receipts"),
            *[F.count_if(rule).alias(name) for name, rule in violations.items()],
        )
        .where(F.greatest(*violations) > 0)
    )


def find_birth_date_spikes(
    users: DataFrame, factor: int = 10, min_accounts: int = 10
) -> DataFrame:
    """Find birth dates with at least `min_accounts` accounts and over `factor` times the mean of the year's other days."""
    by_day = star.filter_not_null(star.accounts(users), "birth_date").groupBy(
        truncate_to_day("birth_date").alias("birth_day")
    )
    by_day = by_day.agg(F.count("*").alias("accounts"))
    accounts = F.col("accounts")
    year_window = Window.partitionBy(F.year("birth_day"))
    return (
        by_day.withColumn(
            "expected_accounts",
            (F.sum(accounts).over(year_window) - accounts) / _OTHER_DAYS_PER_YEAR,
        )
        .where(
            (accounts >= min_accounts)
            & (accounts > factor * F.col("expected_accounts"))
        )
        .withColumn("generation", label_generation("birth_day"))
    )


def find_price_outliers(
    transactions: DataFrame, factor: int = 5, min_lines: int = 10
) -> DataFrame:
    """Return line items whose unit price is more than `factor` times above or below their barcode's exact median.

    Barcodes with fewer than `min_lines` paid line items are skipped.
    """
    price = F.col("unit_price")
    median = F.col("median")
    columns = ["receipt_id", "store_name", "barcode", "final_quantity", "final_sale"]
    lines = star.filter_paid_lines(transactions).select(
        *columns,
        F.round(F.try_divide("final_sale", "final_quantity"), 4).alias("unit_price"),
    )
    medians = materialize(
        lower_medians(lines, ["barcode"], "unit_price").where(
            F.col("row_count") >= min_lines
        )
    )
    return (
        skew_join(lines, medians, "barcode")
        .where((price > median * factor) | (price * factor < median))
        .select(
            *columns, as_double("unit_price"), as_double(median).alias("median_price")
        )
    )


@job
def category_tree_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with multiple parents, whose sales would be split in category reports."""
    return find_multi_parent_categories(DataFolder(spark, data_dir).products)


@job
def account_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that scanned receipts while underage, before signup or before the purchase date."""
    data = DataFolder(spark, data_dir)
    return find_timeline_violations(data.transactions, data.users)


@job
def placeholder_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly frequent birth dates, such as form defaults, and the generation each one inflates."""
    return find_birth_date_spikes(DataFolder(spark, data_dir).users)


@job
def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose unit price is so far from the product's median that it was probably misread."""
    return find_price_outliers(DataFolder(spark, data_dir).transactions)
