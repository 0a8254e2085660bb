"""Infer from a file's values whether its dates are day-first or month-first.

`25/7/2024` parses only as day-first and `7/25/2024` only as month-first, so each counts as a vote for that order.
An ambiguous date such as `4/7/2024` follows the majority for its file and column; ties default to month-first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import trim_whitespace
from tillroll.functions.time_formats import parse_slashed_time, parse_unambiguous_date
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize


def date_order_votes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the vote counts, ambiguous value count and inferred order per `file_name` and `column_name`."""
    cells = df.unpivot("file_name", list(columns), "column_name", "cell").withColumn(
        "cell", trim_whitespace("cell")
    )
    parse_flags = cells.select(
        "file_name",
        "column_name",
        parse_slashed_time("cell", day_first=True).isNotNull().alias("by_day"),
        parse_slashed_time("cell", day_first=False).isNotNull().alias("by_month"),
    )
    parses_day_first = F.col("by_day")
    parses_month_first = F.col("by_month")
    votes = parse_flags.groupBy("file_name", "column_name").agg(
        F.count_if(parses_day_first & ~parses_month_first).alias("day_first_votes"),
        F.count_if(parses_month_first & ~parses_day_first).alias("month_first_votes"),
        F.count_if(parses_day_first & parses_month_first).alias("ambiguous"),
    )
    return votes.withColumn(
        "day_first", F.col("day_first_votes") > F.col("month_first_votes")
    )


def with_iso_times(
    df: DataFrame, columns: Sequence[str], votes: DataFrame
) -> DataFrame:
    """Convert regional timestamp strings to ISO 8601. Other values are left for the cleaning step to validate."""
    day_first = (
        votes.where("day_first")
        .groupBy("file_name")
        .agg(F.collect_set("column_name").alias("_day_first"))
    )
    trimmed = skew_join(df, materialize(day_first), "file_name", "left")
    trimmed = trimmed.withColumns(
        {f"_{name}": trim_whitespace(name) for name in columns}
    )

    def to_iso(name: str) -> Column:
        text = F.col(f"_{name}")
        is_day_first = F.array_contains("_day_first", name).eqNullSafe(True)
        candidates = [
            parse_slashed_time(text, order) for order in (is_day_first, ~is_day_first)
        ]
        return F.coalesce(
            F.coalesce(*candidates, parse_unambiguous_date(text)).cast("string"), name
        )

    return trimmed.withColumns({name: to_iso(name) for name in columns}).select(
        df.columns
    )
