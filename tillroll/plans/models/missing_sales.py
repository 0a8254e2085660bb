"""Impute a line's sale amount as quantity times product price times the store and month price levels.

Prices and price levels are based on medians, so the estimates are robust to refunds and misread amounts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.functions.dates import truncate_to_month
from tillroll.functions.labels import real_brand
from tillroll.functions.measures import as_double, ratio
from tillroll.jobs import job
from tillroll.operators.backoff import CONTEXT, join_with_backoff, with_contexts
from tillroll.operators.skew import skew_join
from tillroll.plans import star
from tillroll.plans.models.training import publish_with_metrics
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.data_folder import DataFolder

HOLDOUT_DAYS = (10, 20, 30)

# Fallback grouping keys for pricing a product with no sales history. The last level matches all products.
PRICE_BACKOFF_LEVELS = (("brand", "category_2"), ("brand",), ("category_2",), ())

# A price level estimated from this many lines is shrunk halfway towards 1.
_SHRINKAGE_PSEUDOCOUNT = 3
_MEDIAN_ACCURACY = 1000
_LINE_COLUMNS = (
    "receipt_id",
    "scan_date",
    "store_name",
    "barcode",
    "final_quantity",
    "final_sale",
)


def predict_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return a `predicted_sale` for each sold line that has a barcode and a missing or `held_out` sale amount."""
    lines = _sold_lines(transactions)
    train_df = lines.where(_is_training()).select(
        "barcode", "store_name", "month", "unit_price"
    )
    to_predict = lines.where(~_is_training())

    raw_prices = train_df.groupBy("barcode").agg(
        _median("unit_price").alias("price"), F.count("*").alias("lines")
    )
    # A barcode with a single line always matches its own median, so it carries no store or month signal.
    comparable = skew_join(
        train_df,
        raw_prices.where((F.col("lines") > 2) & (F.col("price") > 0)),
        "barcode",
    )
    markups = materialize(
        comparable.select(
            "store_name", "month", ratio("unit_price", "price").alias("markup")
        )
    )
    store_levels, month_levels = run_concurrently(
        transactions.sparkSession,
        [partial(_smoothed_markups, markups, key) for key in ("store_name", "month")],
    )

    def with_price_level(df: DataFrame) -> DataFrame:
        levels = skew_join(
            skew_join(df, store_levels, "store_name", "left"),
            month_levels,
            "month",
            "left",
            probe=df,
        )
        levels = levels.fillna(1.0, ["store_name_level", "month_level"])
        return levels.withColumn(
            "price_level", F.col("store_name_level") * F.col("month_level")
        )

    normalized_price = ratio("unit_price", "price_level")
    prices = (
        with_price_level(train_df)
        .groupBy("barcode")
        .agg(_median(normalized_price).alias("price"))
    )
    prices = _impute_missing_prices(
        materialize(prices), to_predict.select("barcode").distinct(), products
    )
    predicted_sale = as_double("final_quantity") * F.col("price") * F.col("price_level")
    return skew_join(
        with_price_level(to_predict), prices, "barcode", "left", probe=to_predict
    ).select(*_LINE_COLUMNS, "held_out", predicted_sale.alias("predicted_sale"))


def evaluate_sale_predictions(
    predictions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the holdout median absolute error for the model and for a global median unit price baseline."""
    overall_price = (
        _sold_lines(transactions)
        .where(_is_training())
        .agg(_median("unit_price"))
        .scalar()
    )
    holdout = predictions.where("held_out").withColumn(
        "baseline", as_double("final_quantity") * overall_price
    )
    return holdout.agg(
        F.count("*").alias("held_out_lines"),
        _median(F.abs(F.col("predicted_sale") - F.col("final_sale"))).alias(
            "median_error"
        ),
        _median(F.abs(F.col("baseline") - F.col("final_sale"))).alias(
            "baseline_median_error"
        ),
    )


def _sold_lines(transactions: DataFrame) -> DataFrame:
    is_holdout_day = F.dayofmonth("scan_date").isin(*HOLDOUT_DAYS).eqNullSafe(True)
    return star.filter_not_null(star.filter_sold_lines(transactions), "barcode").select(
        *_LINE_COLUMNS,
        (F.col("final_sale").isNotNull() & is_holdout_day).alias("held_out"),
        truncate_to_month("scan_date").alias("month"),
        F.greatest(ratio("final_sale", "final_quantity"), F.lit(0.0)).alias(
            "unit_price"
        ),
    )


def _is_training() -> Column:
    return F.col("final_sale").isNotNull() & ~F.col("held_out")


def _median(column: ColumnOrName) -> Column:
    return F.percentile_approx(column, 0.5, _MEDIAN_ACCURACY)


def _smoothed_markups(markups: DataFrame, key: str) -> DataFrame:
    """Return the median markup per `key`, shrunk towards 1 for groups with few lines."""
    weight = F.count("*") / (F.count("*") + _SHRINKAGE_PSEUDOCOUNT)
    return materialize(
        markups.groupBy(key).agg(
            (1 + (_median("markup") - 1) * weight).alias(f"{key}_level")
        )
    )


def _impute_missing_prices(
    prices: DataFrame, barcodes: DataFrame, products: DataFrame
) -> DataFrame:
    """Extend `prices` to unpriced `barcodes` using the median price of the most similar products."""
    catalog = products.groupBy("barcode").agg(
        F.min(real_brand()).alias("brand"), F.min("category_2").alias("category_2")
    )
    group_prices = with_contexts(
        prices.join(catalog, "barcode", "left"), PRICE_BACKOFF_LEVELS
    )
    group_prices = group_prices.groupBy(*CONTEXT).agg(_median("price").alias("price"))
    unpriced = materialize(
        barcodes.join(prices, "barcode", "left_anti").join(catalog, "barcode", "left")
    )
    imputed = join_with_backoff(
        unpriced, "barcode", group_prices, PRICE_BACKOFF_LEVELS
    ).select("barcode", "price")
    return prices.unionByName(materialize(imputed))


@job
def impute_missing_sale(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the missing sale amounts of stored lines from product, store, month and quantity."""
    data = DataFolder(spark, data_dir)
    predictions = predict_sales(data.transactions, data.products)
    return publish_with_metrics(
        "predicted_sales",
        predictions,
        lambda df: evaluate_sale_predictions(df, data.transactions),
        work_dir,
    )
