"""Tests for CSV files with multiline values and regional date formats. All files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dataframe,
    recording_plans,
    settings,
    collect_tuples,
)
from tillroll.functions.cells import parse_time
from tillroll.operators.date_order import date_order_votes, with_iso_times
from tillroll.plans.loading import regional
from tillroll.plans.loading.regional import load_regional_files
from tillroll.plans.loading.screening import InvalidDelivery
from tillroll.plans.loading.store import Store
from tillroll.sources import csv_delivery
from tillroll.sources.csv_delivery import CsvDelivery, read_records
from tillroll.sources.csv_records import join_records
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.specs import TRANSACTIONS

LINES_SCHEMA = "line_no bigint, file_name string, split bigint, line_text string"


def parse_records_sequentially(lines: list[str]) -> list[tuple[int, str]]:
    """Parse a file's lines into CSV records with a sequential scan, as a reference implementation."""

    def get_end_state(line: str, state: str) -> str:
        transitions = {
            "start": {'"': "quoted", ",": "start", "": "plain"},
            "plain": {",": "start", "": "plain"},
            "quoted": {'"': "closed", "": "quoted"},
            "closed": {'"': "quoted", ",": "start", "": "broken"},
            "broken": {"": "broken"},
        }
        for character in line.removesuffix("\r"):
            state = transitions[state].get(character, transitions[state][""])
        return state

    records, pending = [], []
    for line_no, line in enumerate(lines):
        if pending and get_end_state(line, "quoted") == "broken":
            records, pending = records + pending, []
        state = get_end_state(line, "quoted" if pending else "start")
        pending.append((line_no, line))
        if state != "quoted":
            records, pending = [
                *records,
                (pending[0][0], "\n".join(text for _, text in pending)),
            ], []
    return [(line_no, text.removesuffix("\r")) for line_no, text in records + pending]


def test_join_records_matches_sequential_parser_for_random_splits(
    spark, without_broadcast
):
    rng, rows, expected = random.Random(1), [], []
    for file_no in range(150):
        lines = [
            "".join(rng.choices('""",,a\r', k=rng.randrange(5)))
            for _ in range(rng.randrange(40))
        ]
        lines_per_split = rng.choice([1, 2, 3, 7, 100])
        rows += [
            (100 * file_no + i, f"f{file_no}", i // lines_per_split, line)
            for i, line in enumerate(lines)
        ]
        expected += [
            (100 * file_no + i, f"f{file_no}", text)
            for i, text in parse_records_sequentially(lines)
        ]
    assert sum("\n" in row[2] for row in expected) > 100
    assert_same_rows(join_records(make_dataframe(spark, LINES_SCHEMA, rows)), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_read_in_parallel(spark, tmp_path, line_end):
    rng, buffer = random.Random(2), io.StringIO()
    names = [
        "<" + "".join(rng.choices('aé,"\n\r', k=rng.randrange(9))) + ">"
        for _ in range(4000)
    ]
    names[2000] = "<" + "a value longer than several splits\n" * 500 + ">"
    rows = [
        ["receipt", "bought", "scanned", "store"],
        *([f"r{i}", "", "", name] for i, name in enumerate(names)),
    ]
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    (tmp_path / "one.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))

    target = Table(spark, str(tmp_path / "table"))
    split_counts = []

    def count_splits_and_join(lines):
        split_counts.append(lines.select("split").distinct().count())
        return join_records(lines)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        with patch.object(csv_delivery, "join_records", count_splits_and_join):
            load_regional_files(str(tmp_path / "one.csv"), target)
    assert split_counts[0] > 15
    expected = [("one.csv", i + 1, f"r{i}", name) for i, name in enumerate(names)]
    assert_same_rows(
        target.read().select("file_name", "record_no", "receipt_id", "store_name"),
        expected,
    )


@pytest.mark.parametrize("numbered", [True, False])
def test_strict_read_by_records_matches_single_task_read(
    spark, awkward, tmp_path, numbered
):
    whole_file_source = CsvDelivery(spark, str(tmp_path), numbered)
    whole_file_source.write(
        DataFolder(spark, awkward).export(TRANSACTIONS), TRANSACTIONS
    )
    split_source = replace(whole_file_source, by_records=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        actual, expected = (
            collect_tuples(source.read(TRANSACTIONS).orderBy("line_no"))
            for source in (split_source, whole_file_source)
        )
    assert (
        actual == expected
        if numbered
        else [row[1:] for row in actual] == [row[1:] for row in expected]
    )

    (tmp_path / "transactions.csv" / "short.csv").write_text("header\n1,2\n")
    with pytest.raises(SparkRuntimeException, match="Malformed record in short.csv"):
        split_source.read(TRANSACTIONS).collect()


def test_open_quote_exceeding_max_record_bytes_preserves_all_lines(spark):
    lines = ['a,"stray', *["b,c"] * 50, 'late",d', '"short', 'value"']
    df = make_dataframe(
        spark, LINES_SCHEMA, [(i, "f", i // 10, line) for i, line in enumerate(lines)]
    )
    actual_df = (
        join_records(df, max_record_bytes=100).orderBy("line_no").select("line_text")
    )
    assert [text for (text,) in collect_tuples(actual_df)] == [
        *lines[:-2],
        '"short\nvalue"',
    ]


def test_file_names_are_relative_to_input_folder(spark, tmp_path):
    folder = tmp_path / "in 100% + more"
    (folder / "june").mkdir(parents=True)
    (folder / "a b.csv").write_text("one")
    (folder / "june" / "a b.csv.gz").write_bytes(gzip.compress(b'"two\nlines"\n'))
    (folder / "empty.csv").write_text("")
    assert_same_rows(
        read_records(spark, str(folder)),
        [(1, "a b.csv", "one"), (2, "june/a b.csv.gz", '"two\nlines"')],
    )


def test_date_order_is_inferred_per_file_and_column(spark):
    april = datetime(2024, 4, 7)
    july = datetime(2024, 7, 4)
    rows_by_file = {
        "paris": [
            ("25/7/2024", "7/25/2024"),
            (" 13/7/2024 09:30 ", None),
            ("7/26/2024", None),
            ("4/7/2024",) * 2,
        ],
        "tied": [
            ("25/7/2024", "30/2/2024"),
            ("7/25/2024", "25/7/2024 24:00"),
            ("04/07/2024", "4/7/2024"),
        ],
    }
    df = make_dataframe(
        spark,
        "file_name string, a string, b string",
        [(name, *row) for name in rows_by_file for row in rows_by_file[name]],
    )
    votes_df = date_order_votes(df, ["a", "b"])
    assert_same_rows(
        votes_df,
        [("paris", "a", 2, 1, 1, True), ("paris", "b", 0, 1, 1, False)]
        + [("tied", "a", 1, 1, 1, False), ("tied", "b", 0, 0, 1, False)],
    )
    assert_same_rows(
        with_iso_times(df, ["a", "b"], votes_df).select(
            "file_name", parse_time("a"), parse_time("b")
        ),
        [
            ("paris", datetime(2024, 7, 25), datetime(2024, 7, 25)),
            ("paris", datetime(2024, 7, 13, 9, 30), None),
            ("paris", datetime(2024, 7, 26), None),
            ("paris", july, april),
            ("tied", datetime(2024, 7, 25), None),
            ("tied", datetime(2024, 7, 25), None),
            ("tied", april, april),
        ],
    )


def test_timestamp_format_parsing(spark):
    expected = {
        "4 July 2024": datetime(2024, 7, 4),
        "04 September 0001": datetime(1, 9, 4),
        "Jul 4, 2024": datetime(2024, 7, 4),
        "20240704": datetime(2024, 7, 4),
        "2024-07-04T01:02:03.5Z": datetime(2024, 7, 4, 1, 2, 3, 500_000),
        "3/10/2024 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        "29/2/2024": datetime(2024, 2, 29),
    }
    unparseable = [
        "4 july 2024",
        "31 June 2024",
        "4 Juli 2024",
        "29/2/2023",
        "13/13/2024",
        "1/1/0000",
        "1/1/24",
    ]
    expected |= dict.fromkeys(
        [*unparseable, "1/2/2024 10:00:60", "1/2/2024 9:30", "0/1/2024"]
    )
    df = make_dataframe(
        spark, "file_name string, cell string", [(text, text) for text in expected]
    )
    actual_df = with_iso_times(df, ["cell"], date_order_votes(df, ["cell"]))
    assert_same_rows(
        actual_df.select("file_name", parse_time("cell")), expected.items()
    )


@pytest.fixture
def delivery(spark, tmp_path):
    """Create a CSV delivery with a short multiline record, an unclosed quote, a blank line and an ambiguous date."""
    (tmp_path / "transactions.csv").write_text(
        'id,bought\nr1,25/7/2024,,"TWO\nLINES"\nr2,"stray\n\nr3,4/7/2024,4 July 2024,"A, B",u,1,2,3\n'
    )
    return CsvDelivery(spark, str(tmp_path), numbered=False, by_records=True)


def test_load_numbers_records_returns_votes_and_stores_rejects(
    spark, tmp_path, delivery
):
    target = Table(spark, str(tmp_path / "table"))
    votes_df = load_regional_files(f"{delivery.location}/transactions.csv", target)
    july = datetime(2024, 7, 4)
    assert_same_rows(
        target.read().drop("file_name"),
        [
            (
                1,
                "r1",
                datetime(2024, 7, 25),
                None,
                "TWO\nLINES",
                None,
                None,
                None,
                None,
            ),
            (3, "r3", july, july, "A, B", "u", 1, Decimal(2), Decimal(3)),
        ],
    )
    assert_same_rows(
        votes_df.drop("file_name"),
        [("purchase_date", 1, 0, 1, True), ("scan_date", 0, 0, 0, False)],
    )
    assert collect_tuples(
        Table(spark, f"{target.location}/rejects").read().select("line_text")
    ) == [('r2,"stray',)]


def test_store_options_control_regional_csv_handling(spark, tmp_path, delivery):
    def load_and_collect(name: str, **options: bool) -> list[tuple]:
        store = Store(spark, str(tmp_path / name), **options)
        store.load_files(delivery, TRANSACTIONS)
        return collect_tuples(
            store.transactions.orderBy("receipt_id").select(
                F.month("purchase_date"), "store_name"
            )
        )

    assert load_and_collect("voted", regional_dates=True) == [
        (7, "TWO\nLINES"),
        (7, "A, B"),
    ]
    assert load_and_collect("rescued", lenient=True, rescue_dates=True) == [
        (None, "TWO\nLINES"),
        (4, "A, B"),
    ]
    (tmp_path / "transactions.csv").write_text('header\n,,,"TWO\nLINES"\n,"stray\n')
    with pytest.raises(InvalidDelivery, match="1 lines"):
        load_and_collect("strict", regional_dates=True, strict=True)


def test_records_are_numbered_in_small_ranges_without_global_sort(spark, tmp_path):
    records = ['r{},,,"A\nB"', "r{}\n", 'r{},"bad"quote', "r{}", "r{}"] * 12
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_text(
            "\n".join(["header", *(text.format(n) for n, text in enumerate(records))])
        )
    target = Table(spark, str(tmp_path / "out"))
    with patch.object(regional, "_LINES_PER_RANGE", 4), recording_plans() as plans:
        load_regional_files(str(tmp_path / "in"), target)
    assert not re.search(r"rangepartitioning\(file_name", "".join(plans))
    expected = [
        (name, n + 1, f"r{n}")
        for name in ("a.csv", "b.csv")
        for n in range(60)
        if n % 5 != 2
    ]
    assert_same_rows(
        target.read().select("file_name", "record_no", "receipt_id"), expected
    )
    rejected_df = Table(spark, f"{target.location}/rejects").read().select("line_text")
    assert_same_rows(rejected_df, [(f'r{n},"bad"quote',) for n in range(2, 60, 5)] * 2)
