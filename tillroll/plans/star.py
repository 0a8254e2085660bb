"""Star-schema joins from transaction lines to users and products, and filters shared by the reports.

The store has no uniqueness constraints, so a barcode or user id may be duplicated, and a line then
counts once per matching dimension row. These joins avoid that fan-out. Dimension rows are first
deduplicated on the selected columns, and each joined row has a `weight` equal to the number of
rows it represents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.dates import birthday, make_day_interval
from tillroll.operators.sizing import with_size_stats
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize

WEIGHT = "weight"
# Column in a deduplicated user or product dimension: the number of source rows that each row represents.
LISTINGS = "_listings"

# Six months, measured at scan time so that reports do not depend on the run date.
ESTABLISHED_DAYS = 183
ADULT_AGE = 18
# Nobody alive when the data was collected was born earlier.
EARLIEST_BIRTH_YEAR = 1908


def filter_sold_lines(transactions: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity."""
    return transactions.where(F.col("final_quantity") > 0)


def filter_paid_lines(transactions: DataFrame) -> DataFrame:
    """Keep lines that have a unit price: those with a barcode, a positive quantity and a positive sale amount."""
    return filter_sold_lines(transactions).where(
        F.col("barcode").isNotNull() & (F.col("final_sale") > 0)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def accounts(users: DataFrame) -> DataFrame:
    """Deduplicate users to one row per `user_id`, with its earliest `created_date` and `birth_date`."""
    earliest_dates = [
        F.min(name).alias(name) for name in ("created_date", "birth_date")
    ]
    return (
        filter_not_null(users, "id")
        .groupBy(F.col("id").alias("user_id"))
        .agg(*earliest_dates)
    )


def get_age_threshold_dates(users: DataFrame, age: int) -> DataFrame:
    """Return when each `user_id` with a birth date reaches `age` as `of_age_from`, taking the earliest of its rows."""
    grouped_users = filter_not_null(users, "id", "birth_date").groupBy(
        F.col("id").alias("user_id")
    )
    return grouped_users.agg(F.min(birthday("birth_date", age)).alias("of_age_from"))


def is_established(min_days: int = ESTABLISHED_DAYS) -> Column:
    """Check whether the account was at least `min_days` * 24 hours old at scan time."""
    return F.col("scan_date") >= F.col("created_date") + make_day_interval(min_days)


def join_products(
    lines: DataFrame,
    products: DataFrame,
    *columns: ColumnOrName,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Inner join lines to products on barcode, adding `columns` and a `weight`. See `skew_join` for `probe`."""
    return _join_weighted_dimension(
        lines, filter_not_null(products, "barcode"), "barcode", columns, probe
    )


def join_markets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join lines to products with a non-null `category_2` and `brand`, adding both and a `weight`."""
    return join_products(
        lines, filter_not_null(products, "category_2", "brand"), "category_2", "brand"
    )


def join_users(
    lines: DataFrame,
    users: DataFrame,
    *columns: ColumnOrName,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Inner join lines to users on user id, adding `columns` and a `weight`. See `skew_join` for `probe`."""
    return _join_weighted_dimension(
        lines,
        filter_not_null(users, "id").withColumnRenamed("id", "user_id"),
        "user_id",
        columns,
        probe,
    )


def join_totals_to_products(
    totals: DataFrame, products: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Join per-barcode aggregates to products. Like `join_products`, but aggregated rows need no skew handling."""
    return totals.join(
        _listings(filter_not_null(products, "barcode"), "barcode", columns, WEIGHT),
        "barcode",
    )


def prepare_dimension(dimension: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a dimension on `columns`, keeping row counts, and materialize it for repeated streaming joins."""
    return materialize(dimension.groupBy(*columns).agg(F.count("*").alias(LISTINGS)))


def weighted_sum(measure: ColumnOrName) -> Column:
    """Sum `measure` multiplied by `weight`. The result is null if the measure is null in every row."""
    return F.sum(as_column(measure) * F.col(WEIGHT))


def _listings(
    dimension: DataFrame, key: str, columns: tuple[ColumnOrName, ...], count_alias: str
) -> DataFrame:
    if LISTINGS in dimension.columns:
        return dimension.select(key, *columns, F.col(LISTINGS).alias(count_alias))
    return dimension.groupBy(key, *columns).agg(F.count("*").alias(count_alias))


def _join_weighted_dimension(
    lines: DataFrame,
    dimension: DataFrame,
    key: str,
    columns: tuple[ColumnOrName, ...],
    probe: DataFrame | None,
) -> DataFrame:
    listing_counts = _listings(dimension, key, columns, LISTINGS)
    joined = skew_join(
        lines,
        (
            listing_counts
            if LISTINGS in dimension.columns
            else with_size_stats(listing_counts)
        ),
        key,
        probe=probe,
    )
    weight = (
        F.col(LISTINGS) * F.col(WEIGHT) if WEIGHT in lines.columns else F.col(LISTINGS)
    )
    return joined.withColumn(WEIGHT, weight).drop(LISTINGS)
