"""Normalize free-form timestamps such as `Thursday, July 4th, 2024 at 9:30 PM`, `04-JUL-24` and `25.12.2024`.

Values are reformatted but remain strings. Those with a month name or a leading year become ISO 8601. Those with a
numeric day and month become `25/12/2024`, leaving the date order to be inferred per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import parse_time, trim_whitespace
from tillroll.functions.time_formats import (
    FULL_MONTH_NAMES,
    MONTH_NAMES,
    parse_slashed_time,
)

# Two-digit years map to the 100-year window ending in this year.
TWO_DIGIT_YEAR_MAX = 2039

_MONTHS = f"{FULL_MONTH_NAMES},Sept,{MONTH_NAMES}".lower().replace(",", "|")
_WEEKDAY = r"\A(?:(?:mon|tues|wednes|thurs|fri|satur|sun)day|mon|tues?|wed|thu(?:rs)?|fri|sat|sun)\.?,? "
_DAY = r"(?<day>\d\d?)(?:st|nd|rd|th)?"
_MONTH = rf"(?<month>{_MONTHS})\.?"
_YEAR = r"(?<year>\d{4}|\d\d)"
_ZONE = r"(?: ?(?:z|utc|[a-z]{2,3}t|(?:utc|gmt)?[+-]\d\d?(?::?\d\d)?))?"
# An hour without minutes only matches when followed by AM or PM.
_TIME_OF_DAY = (
    r"(?:(?:t|,? (?:at )?)(?<hour>\d\d?)(?=:| ?[ap]\.?m)(?::(?<minute>\d\d)(?::(?<second>\d\d)"
    rf"(?:[.,](?<fraction>\d++))?)?)?(?: ?(?<half>[ap])\.?m\.?)?{_ZONE})?"
)
_COMPACT_TIME_OF_DAY = rf"t?(?<hour>\d\d)(?<minute>\d\d)(?<second>\d\d)(?:[.,](?<fraction>\d++))?(?<half>){_ZONE}"
# Maps each lowercase pattern to whether its `day`/`month` order is ambiguous.
_TIMESTAMP_PATTERNS = {
    rf"(?<day>\d\d?)(?<mark>[./-])(?<month>\d\d?)\k<mark>{_YEAR}{_TIME_OF_DAY}": True,
    rf"(?<year>\d{{4}})(?<mark>[./ -])(?<month>\d\d?|{_MONTHS})\k<mark>(?<day>\d\d?){_TIME_OF_DAY}": False,
    rf"{_DAY}(?: of |\. |[./ -])?{_MONTH}(?:, |[/ -])?{_YEAR}{_TIME_OF_DAY}": False,
    rf"{_MONTH}[/ -]?{_DAY}(?:, ?|[/ -]){_YEAR}{_TIME_OF_DAY}": False,
    rf"{_MONTH} {_DAY}{_TIME_OF_DAY} (?<year>\d{{4}})": False,
    rf"(?<year>\d{{4}})(?<month>\d\d)(?<day>\d\d){_COMPACT_TIME_OF_DAY}": False,
}
_PARTS = ("year", "month", "day", "hour", "minute", "second", "fraction", "half")


def normalize_timestamps(
    rows: DataFrame, columns: Sequence[str], latest_short_year: int = TWO_DIGIT_YEAR_MAX
) -> DataFrame:
    """Rewrite free-form timestamp strings in a format that the regional loader can parse.

    Month and weekday names are English and case-insensitive. Weekdays and time zones are ignored, and formats with an
    ambiguous date order are truncated to whole seconds. ISO 8601 values and invalid timestamps are left unchanged.
    """
    temp_names = {name: f"_tidy_{name}" for name in columns}
    # Each step is a separate projection, so the next step can reuse its result without recomputing it.
    normalized = rows.withColumns(
        {temp: trim_whitespace(name) for name, temp in temp_names.items()}
    )
    for step in (
        _normalize_unparsed_text,
        _split,
        lambda parts: _format_timestamp(parts, latest_short_year),
        _null_if_unparseable,
    ):
        normalized = normalized.withColumns(
            {temp: step(F.col(temp)) for temp in temp_names.values()}
        )
    return normalized.withColumns(
        {name: F.coalesce(temp, name) for name, temp in temp_names.items()}
    ).select(rows.columns)


def _normalize_unparsed_text(text: Column) -> Column:
    single_spaced = F.regexp_replace(F.lower(text), r"(?U)\s++", " ")
    return F.when(
        parse_time(text).isNull(), F.regexp_replace(single_spaced, _WEEKDAY, "")
    )


def _split(text: Column) -> Column:
    """Extract `_PARTS` (empty if absent) with the first matching pattern, and append its ambiguity flag."""
    group_refs = "|".join(f"${{{name}}}" for name in _PARTS)
    templates = {
        rf"\A{regex}\z": f"{group_refs}|{is_ambiguous}"
        for regex, is_ambiguous in _TIMESTAMP_PATTERNS.items()
    }
    matches = [
        F.when(text.rlike(regex), F.regexp_replace(text, regex, template))
        for regex, template in templates.items()
    ]
    return F.split(F.coalesce(*matches), r"\|")


def _format_timestamp(parts: Column, latest_short_year: int) -> Column:
    year, month, day, hour, minute, second, fraction, am_pm, is_ambiguous = (
        parts[i] for i in range(len(_PARTS) + 1)
    )
    full_year = latest_short_year - F.pmod(
        latest_short_year - year.cast("int"), F.lit(100)
    )
    year = F.when(F.length(year) == 2, full_year.cast("string")).otherwise(year)
    month_number = F.find_in_set(month.substr(1, 3), F.lit(MONTH_NAMES.lower()))
    month = F.when(month_number > 0, month_number.cast("string")).otherwise(month)
    hour = F.lpad(hour, 2, "0").cast("int")
    hour = F.when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )

    def concat_padded(separator: str, *numbers: Column) -> Column:
        return F.concat_ws(
            separator, *[F.lpad(number.cast("string"), 2, "0") for number in numbers]
        )

    time_of_day = concat_padded(":", hour, minute, second)
    slashed = F.format_string(
        "%s/%s %s", concat_padded("/", day, month), year, time_of_day
    )
    iso = F.format_string(
        "%s-%s %s.%s",
        year,
        concat_padded("-", month, day),
        time_of_day,
        F.rpad(fraction, 6, "0"),
    )
    return F.when(
        hour.isNotNull(), F.when(is_ambiguous.cast("boolean"), slashed).otherwise(iso)
    )


def _null_if_unparseable(text: Column) -> Column:
    candidates = (
        parse_time(text),
        parse_slashed_time(text, day_first=True),
        parse_slashed_time(text, day_first=False),
    )
    return F.when(F.coalesce(*candidates).isNotNull(), text)
