"""Tests for parsing and validating raw cell values. The corrupted values are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, records, settings, collect_tuples
from tillroll.functions.cells import MISSING_TOKENS, WHITE_SPACE, parse_time
from tillroll.functions.csv_lines import is_well_formed, split_fields, unquote
from tillroll.functions.time_formats import detect_time_format
from tillroll.operators.cleaning import inspect_cells
from tillroll.scratch import materialize
from tillroll.specs import (
    AMOUNT,
    BARCODE,
    GENDER,
    RECEIPT_ID,
    TEXT,
    TIME,
    USER_ID,
    CellType,
    TableSpec,
)

MISSING, UNREADABLE = (None, False), (None, True)


def parse_cells(spark, cell_type: CellType, raw_values) -> dict:
    """Map each raw value to (cleaned value, failed flag). Also check that filters agree, since Spark rewrites them."""
    spec = TableSpec("cells", {"cell": cell_type}, "cell", ("cell",))
    parsed_df = inspect_cells(
        materialize(make_dataframe(spark, spec.delivery_schema, enumerate(raw_values))),
        spec,
    )
    results = {
        row["cell_raw"]: (row["cell"], row["cell_failed"]) for row in records(parsed_df)
    }
    assert parsed_df.where("cell IS NOT NULL").count() == sum(
        value is not None for value, _ in results.values()
    )
    assert parsed_df.where("cell IS NULL").count() == sum(
        value is None for value, _ in results.values()
    )
    assert parsed_df.where("cell_failed").count() == sum(
        failed for _, failed in results.values()
    )
    return results


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_text_is_trimmed_but_otherwise_unchanged(spark):
    expected = {
        **{f"{space}a  B{space}": ("a  B", False) for space in WHITE_SPACE},
        **{f"x{space}": ("x", False) for space in WHITE_SPACE},
        **{f" {token}\t": MISSING for token in MISSING_TOKENS},
        **{
            text: (text, False)
            for text in ("banana", "Nan", "zero", "-1", "à", "~~", "\u200bx", "x\x1f")
        },
        None: MISSING,
    }
    assert parse_cells(spark, TEXT, expected) == expected


def test_timestamps_are_parsed_without_time_zone_conversion(spark):
    expected = {
        "2024-08-21": (datetime(2024, 8, 21), False),
        "0001-01-01": (datetime(1, 1, 1), False),
        "2024-08-21 14:19:06.539 Z": (datetime(2024, 8, 21, 14, 19, 6, 539_000), False),
        "2024-03-10T02:30:00+02:00": (datetime(2024, 3, 10, 2, 30), False),
        "2024-02-29 23:59:59.000001UTC": (datetime(2024, 2, 29, 23, 59, 59, 1), False),
        "NaN": MISSING,
        **dict.fromkeys(
            ["0000-01-01", "2023-02-29", "2024-01-01 24:00:00", "2024-01-01 10:00:60"],
            UNREADABLE,
        ),
        **dict.fromkeys(
            [
                "2024-01-01 Z",
                "2024-01-01 10:00",
                "2024-01-01 10:00:00.1234567",
                "2024",
                "now",
            ],
            UNREADABLE,
        ),
    }
    assert parse_cells(spark, TIME, expected) == expected


def test_barcodes_are_parsed_as_integers(spark):
    expected = {
        **dict.fromkeys(["0012", "12.0", "+12.", "0" * 60 + "12"], (12, False)),
        ".0": (0, False),
        "-9223372036854775808": (-(2**63), False),
        **dict.fromkeys(["-1", "-01.00", "N/A"], MISSING),
        **dict.fromkeys(
            ["1.5", "12.00000000001", "1e3", "9223372036854775808", "zero", "."],
            UNREADABLE,
        ),
    }
    assert parse_cells(spark, BARCODE, expected) == expected


def test_amounts_are_rounded_to_four_decimal_places(spark):
    expected = {
        ".5": (Decimal("0.5"), False),
        "-1": (Decimal(-1), False),
        "-0.00005": (Decimal("-0.0001"), False),
        "0.00004" + "9" * 50: (Decimal(0), False),
        "99999999999999.9999": (Decimal("99999999999999.9999"), False),
        " zero ": MISSING,
        **dict.fromkeys(
            ["Zero", "1,50", "1e3", "inf", "$2", "99999999999999.99995"], UNREADABLE
        ),
    }
    assert parse_cells(spark, AMOUNT, expected) == expected


def test_gender_values_are_normalized(spark):
    expected = {
        **dict.fromkeys(
            ["Non-Binary", "non_binary", "non\nbinary", "not listed, non binary"],
            ("non-binary", False),
        ),
        **dict.fromkeys(
            ["not_listed", "Not Specified", "prefer_not_to_say"], ("not listed", False)
        ),
        **{text: (text, False) for text in ("unknown", "Female", "binary, non")},
    }
    assert parse_cells(spark, GENDER, expected) == expected


def test_malformed_ids_are_flagged_but_retained(spark):
    receipt_id = "zzzzzzzz-1111-AAAA-2222-bbbbbbbbbbbb"
    receipt_cases = {
        receipt_id: False,
        f"<{receipt_id}>": False,
        receipt_id[:-1]: True,
        receipt_id.replace("-", ""): True,
    }
    user_cases = {"a" * 23: True, "a" * 24: False, "a" * 25: False, "é" * 24: True}
    for cell_type, cases in ((RECEIPT_ID, receipt_cases), (USER_ID, user_cases)):
        assert parse_cells(spark, cell_type, cases) == {
            text: (text, failed) for text, failed in cases.items()
        }


def test_cell_type_supports_custom_parser_and_validator(spark):
    lenient_time_type = CellType(
        "datetime",
        "timestamp_ntz",
        parse=lambda text: F.coalesce(
            parse_time(text), detect_time_format(text)["recovered"]
        ),
        check=lambda timestamp: F.year(timestamp) < 2030,
    )
    expected = {
        "7/4/2024": (datetime(2024, 7, 4), False),
        "2031-01-01": (datetime(2031, 1, 1), True),
        "?": UNREADABLE,
    }
    assert parse_cells(spark, lenient_time_type, expected) == expected


def test_detects_alternative_timestamp_formats(spark):
    expected = {
        "3/10/2024 02:30": ("slashes", datetime(2024, 3, 10, 2, 30)),
        "Jul 4, 2024": ("month_name", datetime(2024, 7, 4)),
        "20240229": ("compact", datetime(2024, 2, 29)),
        **dict.fromkeys(
            [
                "13/1/2024",
                "1/1/2024 24:00",
                "JUL 4, 2024",
                "20230229",
                "00000101",
                "1/1/24",
            ],
            (None, None),
        ),
    }
    df = make_dataframe(spark, "text string", zip(expected)).withColumn(
        "reading", detect_time_format("text")
    )
    assert {
        text: (fmt, timestamp)
        for text, fmt, timestamp in collect_tuples(df.select("text", "reading.*"))
    } == expected


def test_csv_lines_are_parsed_strictly(spark):
    expected = {
        'a,"b,c", d ': ["a", "b,c", " d "],
        '"say ""hi""",5" nail,\\': ['say "hi"', '5" nail', "\\"],
        ',"",': ["", "", ""],
        '"' + 'x""' * 200_000 + '"': ['x"' * 200_000],
        **dict.fromkeys(['"never closed', '"a"b', '"a" ,b', '"a""', "1,2,3,4"]),
    }
    fields = F.when(
        is_well_formed("line", 3), F.transform(split_fields("line"), unquote)
    )
    assert (
        dict(
            collect_tuples(
                make_dataframe(spark, "line string", zip(expected)).select(
                    "line", fields
                )
            )
        )
        == expected
    )


def test_table_spec_validates_keys():
    with pytest.raises(ValueError, match="undeclared"):
        TableSpec("shops", {"id": TEXT}, "id", ("id", "town"))
    with pytest.raises(ValueError, match="must include"):
        TableSpec("shops", {"id": TEXT, "town": TEXT}, "id", ("town",))
