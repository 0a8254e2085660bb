"""Tests that free-form timestamps are parsed correctly and other values are left unchanged."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    make_dataframe,
    collect_tuples,
)
from tillroll.functions.cells import parse_time
from tillroll.operators.date_order import date_order_votes, with_iso_times
from tillroll.operators.loose_times import normalize_timestamps
from tillroll.plans.loading.store import Store
from tillroll.plans.merging.warehouse import DeliveryBatch
from tillroll.sources.csv_delivery import CsvDelivery
from tillroll.specs import TRANSACTIONS

CELLS_SCHEMA = "file_name string, cell string"
DATE_FORMATS = [
    "%d.%m.%Y",
    "%m-%d-%y",
    "%Y/%m/%d",
    "%d-%b-%y",
    "%d%b%Y",
    "%A, %B %d, %Y",
    "%a, %d %b %Y",
    "%Y %B %d",
]
TIME_OF_DAY_FORMATS = [
    "",
    " %H:%M",
    "T%H:%M:%S",
    " %I:%M:%S %p",
    " at %I%p",
    ", %H:%M:%S +0200",
]


def read(spark, cells: list[tuple], **options: int) -> list[tuple]:
    normalized_df = make_dataframe(
        spark,
        CELLS_SCHEMA,
        collect_tuples(
            normalize_timestamps(
                make_dataframe(spark, CELLS_SCHEMA, cells), ["cell"], **options
            )
        ),
    )
    iso_df = with_iso_times(
        normalized_df, ["cell"], date_order_votes(normalized_df, ["cell"])
    )
    return collect_tuples(iso_df.select("file_name", parse_time("cell")))


def test_per_file_format_inference_matches_strptime(spark):
    rng = random.Random(3)
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=rng.randrange(69 * 365 * 86400))
        for _ in range(40)
    ]
    cells = [
        (date_fmt + time_fmt, ts.strftime(date_fmt + time_fmt))
        for date_fmt in DATE_FORMATS
        for time_fmt in TIME_OF_DAY_FORMATS
        for ts in timestamps
    ]
    assert_same_rows(
        read(spark, cells), [(fmt, datetime.strptime(text, fmt)) for fmt, text in cells]
    )


def test_parses_free_form_timestamps(spark):
    expected = {
        "Thursday, July 4th, 2024 at 9:30 p.m. EDT": datetime(2024, 7, 4, 21, 30),
        " 1st of  SEPT. 2024\t12 AM ": datetime(2024, 9, 1),
        "Thu Jul  4 09:30:15 UTC 2024": datetime(2024, 7, 4, 9, 30, 15),
        "20240704T093015Z": datetime(2024, 7, 4, 9, 30, 15),
        "2024-7-4 9:30:15,123456789": datetime(2024, 7, 4, 9, 30, 15, 123456),
        "March 10, 2024 2:30": datetime(2024, 3, 10, 2, 30),
        "4. May 24 12:05 pm": datetime(2024, 5, 4, 12, 5),
        "04-JUL-25": datetime(1925, 7, 4),
    }
    assert_same_rows(
        read(spark, [(text, text) for text in expected], latest_short_year=2024),
        expected.items(),
    )


def test_invalid_and_iso_values_are_unchanged(spark):
    # Synthetic values: invalid or incomplete timestamps, non-timestamps and one ISO date.
    cells = [
        "31 June 2024",
        "29.2.2023",
        "13.13.2024",
        "1.2-2024",
        "July 2024",
        "4 Juli 2024",
        "1 May 0000",
        "N/A",
    ]
    cells += [
        "4 July 2024 13:00 PM",
        "4 July 2024 24:00",
        "4 July 2024 9",
        "1" * 100_000,
        "",
        None,
        " 2024-07-04 ",
    ]
    df = make_dataframe(spark, CELLS_SCHEMA, [(cell, cell) for cell in cells])
    assert_same_rows(normalize_timestamps(df, ["cell"]), df)


def test_loose_date_parsing_is_opt_in_for_loads_and_deliveries(spark, tmp_path):
    lines = ["header", 'r1,25.7.24,"July 25th, 2024 9:30 PM"', "r2,4.7.24,04-JUL-2024"]
    (tmp_path / "transactions.csv").write_text("\n".join(lines))
    expected = [
        (datetime(2024, 7, 25), datetime(2024, 7, 25, 21, 30)),
        (datetime(2024, 7, 4),) * 2,
    ]
    for option, timestamps in (
        ("loose_dates", expected),
        ("regional_dates", [(None, None)] * 2),
    ):
        store = Store(spark, str(tmp_path / option), **{option: True})
        store.load_files(
            CsvDelivery(spark, str(tmp_path), numbered=False), TRANSACTIONS
        )
        assert_same_rows(
            store.transactions.select(TRANSACTIONS.time_columns), timestamps
        )

    csv_lines_df = make_dataframe(
        spark,
        TABLE_SCHEMAS["transaction_csv_lines"],
        [(line_no, "t.csv", line) for line_no, line in enumerate(lines)],
    )
    delivery_df = DeliveryBatch.of_csv_lines(
        {TRANSACTIONS: csv_lines_df}, loose_dates=True
    ).rows[TRANSACTIONS]
    assert_same_rows(
        delivery_df.select(*map(parse_time, TRANSACTIONS.time_columns)), expected
    )
