"""Operators for time series with one row per period, whose size is bounded by date range rather than data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(counts: DataFrame, period_column: str, step: Column) -> DataFrame:
    """Add a zero-filled row for each missing period between the first and last period."""
    start = F.col(period_column)
    end = F.coalesce(
        F.lead(period_column).over(Window.orderBy(period_column)) - step, start
    ).cast(counts.schema[period_column].dataType)
    exploded = counts.withColumn("_until", end).withColumn(
        "_filled", F.explode(F.sequence(start, "_until", step))
    )
    is_gap = F.col("_filled") != start
    measures = [
        F.when(is_gap, 0).otherwise(F.col(name)).alias(name)
        for name in counts.columns
        if name != period_column
    ]
    return exploded.select(F.col("_filled").alias(period_column), *measures)
