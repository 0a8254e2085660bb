"""Boundary tests for the age, tenure and label functions."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import make_dataframe, collect_tuples
from tillroll.functions.dates import (
    age_at,
    elapsed_days,
    truncate_to_hour,
    truncate_to_month,
    truncate_to_week,
)
from tillroll.functions.labels import (
    DIPS_AND_SALSAS,
    GENERATIONS,
    label_group,
    label_position,
    label_range,
)
from tillroll.plans.star import is_established


def test_age_counts_completed_years_using_wall_clock_time(spark):
    cases = [
        ("2006-07-01 12:00:00", "2024-07-01 11:59:59.999999", 17),
        ("2006-07-01 12:00:00", "2024-07-01 12:00:00", 18),
        ("2004-02-29 12:00:00", "2022-03-01 11:00:00", 17),
        ("2004-02-29 12:00:00", "2022-03-01 12:00:00", 18),
        ("2004-02-29 12:00:00", "2024-02-29 12:00:00", 20),
        ("2006-03-10 02:30:00", "2024-03-10 03:00:00", 18),
        ("2024-01-01 00:00:01", "2024-01-01 00:00:00", None),
        (None, "2024-01-01 00:00:00", None),
    ]
    df = make_dataframe(
        spark, "birth timestamp_ntz, scan timestamp_ntz, age int", cases
    )
    assert collect_tuples(df.select(age_at("birth", "scan"))) == collect_tuples(
        df.select("age")
    )


def test_tenure_is_measured_in_24_hour_days(spark):
    scans = [
        ("2024-01-01 12:00:00", scan)
        for scan in ("2024-07-02 06:00:00", "2024-07-02 12:00:00", None)
    ]
    df = make_dataframe(
        spark, "created_date timestamp_ntz, scan_date timestamp_ntz", scans
    )
    actual = collect_tuples(
        df.select(elapsed_days("created_date", "scan_date"), is_established())
    )
    assert actual == [(182.75, False), (183.0, True), (None, None)]


def test_timestamp_truncation_ignores_daylight_saving_time(spark):
    df = make_dataframe(spark, "time timestamp_ntz", [("2024-03-10 02:30:00",)])
    actual = collect_tuples(
        df.select(
            truncate_to_hour("time"),
            truncate_to_week("time"),
            truncate_to_month("time"),
        )
    )
    assert actual == [(datetime(2024, 3, 10, 2), date(2024, 3, 4), date(2024, 3, 1))]


def test_generation_year_boundaries(spark):
    years = [
        1899,
        1900,
        1924,
        1925,
        1945,
        1946,
        1964,
        1965,
        1979,
        1980,
        1994,
        1995,
        2012,
        2013,
        2025,
        2026,
    ]
    generation_index = label_position(label_range("year", GENERATIONS), GENERATIONS)
    actual = [
        value
        for (value,) in collect_tuples(
            make_dataframe(spark, "year int", zip(years)).select(generation_index)
        )
    ]
    assert actual == [None, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, None]


def test_maps_subcategories_to_groups(spark):
    expected = {
        "Guacamole": "Salsa",
        "Hummus": "Dips",
        "hummus": None,
        "Queso": None,
        None: None,
    }
    df = make_dataframe(spark, "category string", zip(expected))
    assert (
        dict(
            collect_tuples(
                df.select("category", label_group("category", DIPS_AND_SALSAS))
            )
        )
        == expected
    )
