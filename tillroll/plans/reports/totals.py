"""Additive, retractable partial aggregates for the three headline reports.

Every line has a `weight`, which may be negative. Adding the totals of two sets of lines gives the totals of their
union, so a report can be merged from independently computed partial aggregates or updated incrementally.

Two scorecard metrics are not additive: a brand's distinct buyers, and its line count for products that a known
user has ever scanned. For these, line counts are kept per buyer and per product, and the metric is derived from
the positive counts. Similarly, the count of priced lines distinguishes a sum of 0 from a null sum.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import named, or_zero, sum_where
from tillroll.operators import union_all
from tillroll.operators.sieve import bloom_prefilter
from tillroll.operators.sizing import fits_broadcast, with_size_stats
from tillroll.operators.skew import skew_join
from tillroll.plans import star
from tillroll.plans.reports.generations import (
    HEALTH_AND_WELLNESS,
    adult_lines,
    with_shares,
)
from tillroll.plans.reports.publishing import (
    BRAND_SCORECARD,
    GENERATION_SHARE,
    TOP_BRANDS,
    Report,
)
from tillroll.plans.reports.scorecards import DIPS_AND_SALSA, ranked_brands
from tillroll.plans.reports.top_brands import best_sellers
from tillroll.sources.tally import sum_by_key

METRIC_KEY = ("report", "label", "sub_category")
PRODUCT_KEY = ("barcode", "brand", "sub_category")
BUYER_KEY = ("user_id", "brand")

_SALES_METRICS = ("lines", "priced_lines", "sales")
_PRODUCT_METRICS = (
    *_SALES_METRICS,
    "quantity",
    "lines_with_receipt",
    "lines_with_user",
)
_METRIC_COLUMNS = (*_PRODUCT_METRICS, "users_in_table", "distinct_users")
_AMOUNT_TYPES = dict.fromkeys(("sales", "quantity"), "decimal(38,4)")


class ReportTotals(NamedTuple):
    """Partial report aggregates for a set of weighted lines.

    Attributes:
        sales: Line counts and sales per `label` for the top brands and generation share reports.
        products: Scorecard sums per product and brand, plus `known_lines`, which includes unsold lines.
        buyers: Scorecard `lines` count per user and brand.
    """

    sales: DataFrame
    products: DataFrame
    buyers: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, users: DataFrame, products: DataFrame
    ) -> ReportTotals:
        """Aggregate lines into report totals. `weight` defaults to 1 if the column is missing.

        Lines are joined to users first, then aggregated before the product join. Lines that are co-partitioned
        with their users are therefore never shuffled, regardless of the size of the user and product tables.
        """
        if star.WEIGHT not in lines.columns:
            lines = lines.withColumn(star.WEIGHT, F.lit(1))
        lines = star.filter_not_null(lines, "barcode")
        sales = _aggregate_established_sales(lines, users, products).unionByName(
            _aggregate_generation_sales(lines, users, products)
        )
        purchases = _aggregate_category_purchases(lines, users, products)
        return cls(
            sales,
            _aggregate_weighted_sums(
                purchases, PRODUCT_KEY, (*_PRODUCT_METRICS, "known_lines")
            ),
            _aggregate_weighted_sums(
                star.filter_not_null(purchases, "user_id"), BUYER_KEY, ["lines"]
            ),
        )

    @classmethod
    def sum(cls, partials: Iterable[ReportTotals]) -> ReportTotals:
        """Merge partial totals by key, dropping rows that net to zero."""
        keys = (METRIC_KEY[:2], PRODUCT_KEY, BUYER_KEY)
        return cls(
            *(
                sum_by_key(union_all(dfs), key)
                for dfs, key in zip(zip(*partials, strict=True), keys, strict=True)
            )
        )

    def figures(self) -> DataFrame:
        """Return all report metrics as rows to be summed by `METRIC_KEY`. The totals must cover all lines."""
        return union_all(
            [
                to_metric_rows(self.sales),
                product_figures(self.products),
                buyer_figures(self.buyers),
            ]
        )


def to_metric_rows(df: DataFrame, sign: int = 1) -> DataFrame:
    """Conform to the metric schema and multiply metrics by `sign`. Missing keys become null, missing metrics 0."""

    def column_or_null(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None)

    metrics = {
        name: (or_zero(column_or_null(name)) * sign).cast(
            _AMOUNT_TYPES.get(name, "bigint")
        )
        for name in _METRIC_COLUMNS
    }
    return df.select(
        *[column_or_null(name).cast("string").alias(name) for name in METRIC_KEY],
        *named(metrics),
    )


def product_figures(products: DataFrame, sign: int = 1) -> DataFrame:
    """Convert product totals to scorecard metric rows. The totals must cover all lines."""
    known_product_lines = F.when(F.col("known_lines") > 0, F.col("lines"))
    return to_metric_rows(
        _add_report_labels(
            products.withColumn("users_in_table", known_product_lines), BRAND_SCORECARD
        ),
        sign,
    )


def buyer_figures(buyers: DataFrame, sign: int = 1) -> DataFrame:
    """Convert buyer totals to scorecard metric rows. The totals must cover all lines."""
    distinct_buyers = buyers.where(F.col("lines") > 0).select(
        "brand", F.lit(1).alias("distinct_users")
    )
    return to_metric_rows(_add_report_labels(distinct_buyers, BRAND_SCORECARD), sign)


def build_reports_from_metrics(metrics: DataFrame) -> dict[Report, DataFrame]:
    """Build the headline reports from metric rows. Results exactly match those computed from the source tables."""
    sub_category = F.min(F.when(F.col("lines") > 0, F.col("sub_category"))).alias(
        "sub_category"
    )
    label_totals = metrics.groupBy("report", "label").agg(
        sub_category, *[F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    )
    label_totals = label_totals.where(F.col("lines") > 0).withColumn(
        "sales", F.when(F.col("priced_lines") > 0, F.col("sales"))
    )

    def get_report_rows(report: Report, **renames: str) -> DataFrame:
        return label_totals.where(F.col("report") == report.name).withColumnsRenamed(
            {"label": report.label, **renames}
        )

    generations = get_report_rows(GENERATION_SHARE).withColumn(
        "category_1", F.lit(HEALTH_AND_WELLNESS)
    )
    output_names = {
        "lines": "total_receipts",
        "quantity": "total_qty",
        "lines_with_user": "total_users",
    }
    brands = get_report_rows(BRAND_SCORECARD, sales="total_sales", **output_names)
    return {
        TOP_BRANDS: best_sellers(get_report_rows(TOP_BRANDS, sales="total_sales")),
        GENERATION_SHARE: with_shares(generations),
        BRAND_SCORECARD: ranked_brands(brands, "users_in_table", "distinct_users"),
    }


def _aggregate_established_sales(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    sold_lines = star.filter_sold_lines(lines).select(
        "user_id", "scan_date", "barcode", "final_sale", star.WEIGHT
    )
    established_lines = star.join_users(
        sold_lines, users, "created_date", probe=lines
    ).where(star.is_established())
    barcode_totals = established_lines.groupBy("barcode").agg(
        *named(_build_sales_aggregates(F.lit(True)))
    )
    branded_totals = star.join_totals_to_products(
        barcode_totals, star.filter_not_null(products, "brand"), "brand"
    )
    return _add_report_labels(
        _aggregate_weighted_sums(branded_totals, ["brand"], _SALES_METRICS), TOP_BRANDS
    )


def _aggregate_generation_sales(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    category_products = products.where(F.col("category_1") == HEALTH_AND_WELLNESS)
    candidate_lines = _prefilter_by_products(lines, category_products).select(
        "user_id", "scan_date", "barcode", "final_sale", star.WEIGHT
    )
    adult_purchases = adult_lines(candidate_lines, users, probe=lines)
    barcode_totals = adult_purchases.groupBy("barcode", "generation").agg(
        *named(_build_sales_aggregates(F.lit(True)))
    )
    matched_totals = star.join_totals_to_products(barcode_totals, category_products)
    return _add_report_labels(
        _aggregate_weighted_sums(matched_totals, ["generation"], _SALES_METRICS),
        GENERATION_SHARE,
    )


def _aggregate_category_purchases(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum scorecard metrics per user and barcode, then join brands with their listing counts as `weight`."""
    branded_products = DIPS_AND_SALSA.branded_products(products)
    is_sold = F.col("final_quantity") > 0
    aggregates = {
        **_build_sales_aggregates(is_sold),
        "quantity": star.weighted_sum(F.when(is_sold, F.col("final_quantity"))),
        "lines_with_receipt": sum_where(
            is_sold & F.isnotnull("receipt_id"), star.WEIGHT
        ),
        "lines_with_user": sum_where(is_sold & F.isnotnull("user_id"), star.WEIGHT),
        "scans": F.sum(star.WEIGHT),
    }
    purchases = (
        _prefilter_by_products(lines, branded_products)
        .groupBy("user_id", "barcode")
        .agg(*named(aggregates))
    )
    known_users = star.accounts(users).select("user_id", F.lit(True).alias("known"))
    purchases = skew_join(purchases, known_users, "user_id", "left", probe=lines)
    purchases = purchases.withColumn(
        "known_lines", F.when(F.col("known"), F.col("scans"))
    )
    return star.join_products(
        purchases, branded_products, "brand", "sub_category", probe=lines
    )


def _prefilter_by_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Prefilter lines by barcode without a shuffle. A later join removes any Bloom filter false positives."""
    barcodes = with_size_stats(products.select("barcode"))
    return (
        lines.join(barcodes, "barcode", "left_semi")
        if fits_broadcast(barcodes)
        else bloom_prefilter(lines, barcodes)
    )


def _build_sales_aggregates(condition: Column) -> dict[str, Column]:
    return {
        "lines": sum_where(condition, star.WEIGHT),
        "priced_lines": sum_where(condition & F.isnotnull("final_sale"), star.WEIGHT),
        "sales": star.weighted_sum(F.when(condition, F.col("final_sale"))),
    }


def _aggregate_weighted_sums(
    df: DataFrame, key: Iterable[str], measures: Iterable[str]
) -> DataFrame:
    aggregates = {
        name: or_zero(star.weighted_sum(name)).cast(_AMOUNT_TYPES.get(name, "bigint"))
        for name in measures
    }
    return df.groupBy(*key).agg(*named(aggregates))


def _add_report_labels(df: DataFrame, report: Report) -> DataFrame:
    return df.withColumnRenamed(report.label, "label").withColumn(
        "report", F.lit(report.name)
    )
