"""Arithmetic for report metrics. Monetary amounts are summed as decimals and cast to double only at the end."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column


def as_double(number: ColumnOrName) -> Column:
    """Cast to double. A named column keeps its name."""
    return as_column(number).cast("double")


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return ratio(as_column(part) * 100, total)


def percent_change(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is 0."""
    return percent(as_column(current) - as_column(previous), previous)


def sum_where(condition: ColumnOrName, number: ColumnOrName) -> Column:
    """Sum `number` over the rows matching `condition`, returning null if there are none."""
    return F.sum(F.when(as_column(condition), as_column(number)))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column | str | int) -> Column:
    """Build a struct from the given fields, converting Python values to literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
