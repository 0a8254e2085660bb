"""Parsers for raw string values. Unparseable input returns null instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,4)"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unanchored ASCII alphanumeric patterns that a valid ID must contain.
RECEIPT_ID_PATTERN = r"\p{Alnum}{8}(?:-\p{Alnum}{4}){3}-\p{Alnum}{12}"
USER_ID_PATTERN = r"\p{Alnum}{24}"

# (pattern, canonical label) pairs for normalizing gender values; the first match wins.
GENDER_SPELLINGS = (
    ("non.*binary", "non-binary"),
    ("not.*(list|specifi)", "not listed"),
    ("prefer.*not", "not listed"),
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIME_ZONE_PATTERN = r" ?(?:Z|UTC|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:\z|[ T]{_TIME_PATTERN}))(?:{_TIME_ZONE_PATTERN})?\z"
)
_NUMBER_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z"
_INTEGER_PATTERN = r"\A([+-]?\d++)(?:\.0*+)?\z"
_POINT_ZERO_PATTERN = r"\A[+-]?\.0++\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces.

    Trimming by a character list is slow, so it is skipped when both ends are visible ASCII.
    """
    text = as_column(text)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if it is empty or unmatched.

    An empty string would make a downstream `try_cast` throw and catch an exception for each row.
    """
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or datetime as `timestamp_ntz`. A time zone suffix is accepted but ignored."""
    return regexp_extract_or_null(text, _ISO_TIMESTAMP_PATTERN).try_cast(
        "timestamp_ntz"
    )


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, accepting forms such as `0012` and `12.0`.

    The digits are cast directly. Spark's optimizer assumes that a cast from decimal never produces nulls,
    so overflowing values would otherwise pass a not-null filter.
    """
    integer_part = regexp_extract_or_null(text, _INTEGER_PATTERN).try_cast("bigint")
    return F.coalesce(
        integer_part, F.when(as_column(text).rlike(_POINT_ZERO_PATTERN), 0)
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain number as a decimal with scale 4, so that sums do not depend on row order."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE))


def fold_spellings(
    text: ColumnOrName, spellings: Sequence[tuple[str, str]] = GENDER_SPELLINGS
) -> Column:
    """Normalize text to the label of the first matching pattern (case-insensitive). Unmatched text is unchanged."""
    text = as_column(text)
    return F.coalesce(
        *[F.when(text.rlike(f"(?is){pattern}"), label) for pattern, label in spellings],
        text,
    )
