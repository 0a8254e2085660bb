"""Expressions that map ranges and groups of values to labels, and the mappings used in reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

Ranges = Mapping[str, tuple[int, int]]
Groups = Mapping[str, Sequence[str]]

# First and last birth year of each generation, oldest first.
GENERATIONS: Ranges = {
    "The Greatest Generation": (1900, 1924),
    "The Silent Generation": (1925, 1945),
    "Baby Boomers": (1946, 1964),
    "Generation X": (1965, 1979),
    "Millennials": (1980, 1994),
    "Generation Z": (1995, 2012),
    "Gen Alpha": (2013, 2025),
}

# Third-level product categories classified as dips or salsas.
DIPS_AND_SALSAS: Groups = {
    "Dips": (
        "Hummus",
        "Ranch Dip",
        "Dip Mixes",
        "Other Dips",
        "French Onion Dip",
        "Cheese Dip",
        "Bean Dip",
        "Dessert Dips",
    ),
    "Salsa": ("Salsa", "Guacamole"),
}

# The catalog's placeholder for an unidentified brand.
PLACEHOLDER_BRAND = "BRAND NOT KNOWN"


def label_range(value: ColumnOrName, ranges: Ranges) -> Column:
    """Return the label of the first inclusive range containing the value, or null if none does."""
    value = as_column(value)
    return F.coalesce(
        *[
            F.when(value.between(low, high), label)
            for label, (low, high) in ranges.items()
        ]
    )


def label_group(value: ColumnOrName, groups: Groups) -> Column:
    """Return the label of the first group containing the value, or null if none does."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value.isin(*members), label) for label, members in groups.items()]
    )


def label_position(label: ColumnOrName, labels: Iterable[str]) -> Column:
    """Return the zero-based index of `label` in `labels`, or null if it is not found."""
    label = as_column(label)
    return F.coalesce(
        *[F.when(label == candidate, index) for index, candidate in enumerate(labels)]
    )


def label_generation(
    birth_date: ColumnOrName, generations: Ranges = GENERATIONS
) -> Column:
    """Return the generation label for a birth date, or null if none matches."""
    return label_range(F.year(birth_date), generations)


def real_brand(brand: ColumnOrName = "brand") -> Column:
    """Replace the catalog's placeholder brand with null."""
    return F.nullif(as_column(brand), F.lit(PLACEHOLDER_BRAND))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
