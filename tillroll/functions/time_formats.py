"""Parsers for date and timestamp formats other than ISO 8601."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.cells import regexp_extract_or_null, parse_time
from tillroll.functions.measures import record

MONTH_NAMES = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
FULL_MONTH_NAMES = "January,February,March,April,May,June,July,August,September,October,November,December"

# Each pattern has named groups for `year`, `day` and one of `month`, `month_name` or `full_month_name`.
# The `hour`, `minute` and `second` groups are optional.
TIME_FORMATS = {
    "slashes": r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})(?: (?P<hour>\d\d):(?P<minute>\d\d))?",
    "month_name": r"(?P<month_name>[A-Z][a-z]{2}) (?P<day>\d\d?), (?P<year>\d{4})",
    "compact": r"(?P<year>\d{4})(?P<month>\d\d)(?P<day>\d\d)",
}
_DAY_FULL_MONTH_PATTERN = (
    r"(?P<day>\d\d?) (?P<full_month_name>[A-Z][a-z]{2,8}) (?P<year>\d{4})"
)
_SLASHED_TIMESTAMP_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})((?: (?:[01]\d|2[0-3])(?::[0-5]\d){1,2})?)\z"
)


def parse_formatted_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp using `pattern`. Return null unless the entire string matches and is a valid timestamp."""
    groups = re.compile(pattern).groupindex
    anchored_pattern = r"\A(?:" + re.sub(r"\?P<\w+>", "", pattern) + r")\z"
    parts = {
        name: regexp_extract_or_null(text, anchored_pattern, index)
        for name, index in groups.items()
    }
    for name, month_names in (
        ("month_name", MONTH_NAMES),
        ("full_month_name", FULL_MONTH_NAMES),
    ):
        if name in parts:
            parts["month"] = F.find_in_set(parts[name], F.lit(month_names))
    year, month, day, hour, minute, second = (
        parts.get(name, F.lit(None)).try_cast("int")
        for name in ("year", "month", "day", "hour", "minute", "second")
    )
    hour, minute, second = (
        F.coalesce(part, F.lit(0)) for part in (hour, minute, second)
    )
    return F.when(
        (year > 0) & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def detect_time_format(
    text: ColumnOrName, formats: Mapping[str, str] = TIME_FORMATS
) -> Column:
    """Return a struct of `format_name` and the `recovered` timestamp for the first format that parses, or null."""
    results = [
        record(format_name=name, recovered=parse_formatted_time(text, fmt))
        for name, fmt in formats.items()
    ]
    return F.get(
        F.filter(F.array(*results), lambda result: result["recovered"].isNotNull()), 0
    )


def parse_any_time(text: ColumnOrName) -> Column:
    """Parse a timestamp as ISO 8601, falling back to each of `TIME_FORMATS`."""
    return F.coalesce(
        parse_time(text),
        *[parse_formatted_time(text, fmt) for fmt in TIME_FORMATS.values()],
    )


def parse_slashed_time(text: ColumnOrName, day_first: Column | bool) -> Column:
    """Parse a date such as `25/7/2024` with optional `HH:MM` or `HH:MM:SS`, returning null if invalid.

    `day_first` selects day/month order instead of month/day.
    """
    text = as_column(text)
    replacement = F.when(F.lit(day_first), "$3-$2-$1$4").otherwise("$3-$1-$2$4")
    reordered = F.regexp_replace(text, F.lit(_SLASHED_TIMESTAMP_PATTERN), replacement)
    return F.when(
        text.rlike(_SLASHED_TIMESTAMP_PATTERN), reordered.try_cast("timestamp_ntz")
    )


def parse_unambiguous_date(text: ColumnOrName) -> Column:
    """Parse a date with unambiguous day/month order: `4 July 2024`, `Jul 4, 2024` or `20240704`."""
    formats = (
        _DAY_FULL_MONTH_PATTERN,
        TIME_FORMATS["month_name"],
        TIME_FORMATS["compact"],
    )
    return F.coalesce(*[parse_formatted_time(text, fmt) for fmt in formats])
