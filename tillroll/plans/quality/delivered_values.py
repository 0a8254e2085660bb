"""Value profiling for a delivery: raw value frequencies and implausible values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cells import null_if_missing, trim_whitespace
from tillroll.functions.labels import Ranges, label_range
from tillroll.functions.measures import as_double, or_zero, ratio, record
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.cleaning import inspect_cells
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import PRODUCTS, TRANSACTIONS, USERS, TableSpec

# Birth year ranges by plausibility: older than anyone alive, adult, underage, and too young to sign up.
BIRTH_YEAR_BANDS: Ranges = {
    "highly_questionable_old": (1, 1907),
    "plausible": (1908, 2006),
    "moderately_questionable": (2007, 2013),
    "highly_questionable_young": (2014, 9999),
}

CATEGORICAL_COLUMNS = {
    USERS: ("gender", "state", "language"),
    PRODUCTS: ("brand", "manufacturer"),
    TRANSACTIONS: ("store_name",),
}


def summarize_birth_year_bands(
    users: DataFrame, bands: Ranges = BIRTH_YEAR_BANDS
) -> DataFrame:
    """Return the row count, distinct user count and min/max birth year for each band present in typed user rows."""
    year = F.year("birth_date")
    band = F.when(year.isNull(), "missing").otherwise(label_range(year, bands))
    return users.groupBy(band.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_users"),
        F.min(year).alias("min_year"),
        F.max(year).alias("max_year"),
    )


def profile_raw_values(
    delivery: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct `raw_value` in the given columns with its frequency and cleaned value.

    Values are aggregated first, so each distinct value is cleaned only once.
    """
    cells = F.array(
        *[record(column_name=name, raw_value=F.col(name)) for name in columns]
    )
    cleaning_exprs = []
    for name in columns:
        cell_type = spec.cell_types[name]
        cleaned_value = cell_type.parse(
            null_if_missing("trimmed", cell_type.missing_tokens)
        ).cast("string")
        cleaning_exprs.append(F.when(F.col("column_name") == name, cleaned_value))
    counts = (
        delivery.select(F.inline(cells))
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("trimmed", trim_whitespace("raw_value")).select(
        "column_name",
        "raw_value",
        F.coalesce(*cleaning_exprs).alias("cleaned_value"),
        "row_count",
        ratio("row_count", delivery.agg(F.count("*")).scalar()).alias("row_share"),
    )


def summarize_quantity_anomalies(delivery: DataFrame) -> DataFrame:
    """Aggregate rows, receipts and sales by quantity anomaly type in a single pass over delivered transactions."""
    quantity = F.col("final_quantity")
    is_word_zero = trim_whitespace("final_quantity_raw") == "zero"
    anomaly_rules = {
        "word_zero": is_word_zero,
        "unreadable": F.col("final_quantity_failed"),
        "fractional": quantity != F.floor(quantity),
        "negative": quantity < 0,
        "sale_without_quantity": (F.col("final_sale") > 0)
        & (is_word_zero | (quantity == 0)),
    }
    anomaly = F.explode(
        F.array(*[F.when(rule, name) for name, rule in anomaly_rules.items()])
    ).alias("anomaly")
    counts = (
        inspect_cells(delivery, TRANSACTIONS)
        .select(anomaly, "receipt_id", "final_sale")
        .where(F.col("anomaly").isNotNull())
        .groupBy("anomaly")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.sum("final_sale").alias("total_sales"),
        )
    )
    anomaly_types = delivery.sparkSession.tvf.explode(F.lit(list(anomaly_rules))).toDF(
        "anomaly"
    )
    return anomaly_types.join(counts, "anomaly", "left").select(
        "anomaly",
        *[or_zero(name).alias(name) for name in ("row_count", "receipts")],
        as_double("total_sales"),
    )


@job
def birth_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered users by birth year plausibility."""
    return summarize_birth_year_bands(DataFolder(spark, data_dir).cleaned(USERS))


@job
def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw value frequencies for the categorical columns to identify missing cleaning rules."""
    data = DataFolder(spark, data_dir)
    return union_all(
        profile_raw_values(data.export(spec), spec, columns)
        for spec, columns in CATEGORICAL_COLUMNS.items()
    )


@job
def quantity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-numeric, fractional and negative quantities in the delivery, and sales without a quantity."""
    return summarize_quantity_anomalies(
        DataFolder(spark, data_dir).delivery(TRANSACTIONS)
    )
