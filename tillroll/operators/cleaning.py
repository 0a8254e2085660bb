"""Parse raw text into typed rows according to a table spec, and count validation failures.

Each step is a projection, so cleaning needs no shuffle and unused columns are never parsed.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import null_if_missing, trim_whitespace
from tillroll.functions.labels import concat_matching_names
from tillroll.functions.measures import record
from tillroll.specs import LINE_NO, TableSpec


class _Projections(NamedTuple):
    """Separate projections, so that a cell is trimmed and parsed once however often it is used."""

    trim: list[Column]
    drop_missing: list[Column]
    parse: list[Column]
    check: list[Column]


def inspect_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean every cell and add diagnostic columns.

    The result has `line_no` and, for each typed column `c`: `c_raw` (the original value), `c_text` (the
    trimmed text, or null for a missing token) and `c_failed` (whether the value is unparseable or fails
    its type's check). Missing values never count as failures.
    """
    for projection in _build_projections(spec):
        df = df.select(projection)
    return df


def clean(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `line_no` and the typed columns. Missing and unparseable values become null; no rows are dropped."""
    return inspect_cells(raw_df, spec).select(LINE_NO, *spec.columns)


def check(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the cleaned rows plus only the `c_failed` flags, since Spark does not prune columns below `observe`."""
    return inspect_cells(raw_df, spec).select(
        LINE_NO, *spec.columns, *[f"{name}_failed" for name in spec.columns]
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter cleaned rows without re-evaluating the cleaning expressions.

    Predicate pushdown would inline the parser at the scan for every reference to a value, which prunes
    nothing and can cost several times as much as the cleaning. Spark cannot push the filter past `explode`.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .where("_keep")
        .drop("_keep")
    )


def drop_null_entities(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Drop cleaned rows whose entity key is null."""
    return filter_without_pushdown(df, F.isnotnull(spec.entity))


def raw_columns(spec: TableSpec) -> list[Column]:
    """Return the projection that restores raw rows from the output of `inspect_cells`."""
    return [
        F.col(LINE_NO),
        *[F.col(f"{name}_raw").alias(name) for name in spec.columns],
    ]


def failed_columns(spec: TableSpec) -> Column:
    """Return the names of an inspected row's failed columns, comma-separated in schema order."""
    return concat_matching_names(
        {name: F.col(f"{name}_failed") for name in spec.columns}
    )


@cache
def column_checks(spec: TableSpec) -> Column:
    """Build an aggregate over checked rows that yields an array of validation results, one per column."""
    results = []
    for name, cell_type in spec.cell_types.items():
        failed = F.col(f"{name}_failed")
        results.append(
            record(
                table_name=spec.name,
                column_name=name,
                check_type=cell_type.check_type,
                row_count=F.count("*"),
                missing_count=F.count_if(F.col(name).isNull() & ~failed),
                failed_count=F.count_if(failed),
                first_failed_line_no=F.min(F.when(failed, F.col(LINE_NO))),
                passed=F.count_if(failed) == 0,
            )
        )
    return F.array(*results)


def validate(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of validation results per column, computed in a single pass over the raw data."""
    return (
        inspect_cells(raw_df, spec)
        .agg(column_checks(spec).alias("checks"))
        .select(F.inline("checks"))
    )


@cache
def _build_projections(spec: TableSpec) -> _Projections:
    steps = _Projections(
        [F.col(LINE_NO)], [F.col(LINE_NO)], [F.col("*")], [F.col(LINE_NO)]
    )
    for name, cell_type in spec.cell_types.items():
        raw = F.col(f"{name}_raw")
        text = F.col(f"{name}_text")
        value = F.col(name)
        is_valid = (
            value.isNotNull()
            if cell_type.check is None
            else F.coalesce(cell_type.check(value), F.lit(False))
        )
        cleaned = (
            value
            if cell_type.missing_value is None
            else F.nullif(value, F.lit(cell_type.missing_value))
        )
        steps.trim.extend(
            [value.alias(f"{name}_raw"), trim_whitespace(name).alias(name)]
        )
        steps.drop_missing.extend(
            [raw, null_if_missing(name, cell_type.missing_tokens).alias(f"{name}_text")]
        )
        steps.parse.append(cell_type.parse(text).alias(name))
        steps.check.extend(
            [
                cleaned.alias(name),
                raw,
                text,
                (text.isNotNull() & ~is_valid).alias(f"{name}_failed"),
            ]
        )
    return steps
