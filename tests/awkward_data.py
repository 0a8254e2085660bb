"""Synthetic dirty tables, drawn from small value pools to force collisions and hit every rule's boundary values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tillroll.functions.cells import MISSING_TOKENS, WHITE_SPACE

USER = "0123456789abcdef0123456"
USER_IDS = [
    *(USER + suffix for suffix in "0123456789"),
    *(f"{number * 7919**6:024x}"[:24] for number in range(1, 25)),
    (USER + "a").upper(),
    USER + "a",
    USER,
    USER + "00",
    *(
        "",
        "x",
        "y",
        "xy",
        "É",
        "é",
        "😀b",
        "ab",
        " padded ",
        "a" * 300,
        "a" * 299,
        "a" * 128 + "b" + "a" * 171,
    ),
]
BRAND_VALUES = [
    *(
        "ALPINE",
        "Alpine",
        "ALPINE®",
        "ALPINES",
        "ALPIN",
        "ALPONES",
        "OLPONES",
        "BRAND NOT KNOWN",
    ),
    *(
        "",
        "-",
        "&",
        "～",
        "😀",
        "ZESTY",
        "zesty",
        "BROOK & CO",
        "BROOKCO",
        "O'MALLEY",
        "NA",
    ),
]
STORES = [
    *("MART", "mart", "MART #2", "", "#1", "店" * 2000),
    *('THE "BEST", INC.', "A\\", '\\"', "two\nlines", "a\r\nb", "a\rb"),
]
CATEGORIES = [
    *(
        ("Snacks", "Dips & Salsa", subcategory)
        for subcategory in ("Salsa", "Guacamole", "Hummus", "Bean Dip", "Queso", None)
    ),
    ("Health & Wellness", "Remedies", "Sleep"),
    ("Health & Wellness", "Remedies", "Salsa"),
    ("Health & Wellness", "Dips & Salsa", "Hummus"),
    ("Health & Wellness", None, "Sleep"),
    ("", "", ""),
    (None, "Remedies", None),
]
BARCODES = [*range(60), 100_004, 200_005, -1, -20, 2**63 - 1, -(2**63)]
AMOUNTS = [
    *["1", "2", "2.5", "3"] * 8,
    "0",
    "-1",
    "-2.5",
    "0.0001",
    "0.5",
    "0.2",
    "12.5",
    "15",
    "99999999999999.9999",
]

# Timestamps near DST gaps and overlaps, leap days and month boundaries.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 6),
    datetime(2022, 2, 28, 12),
    datetime(2022, 3, 1, 12),
    datetime(2022, 12, 31, 23, 45),
    datetime(2023, 3, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (-30, 0, 30, 60)
    for micros in (-1, 0, 0, 1)
]
BIRTH_DATES = [
    *(
        datetime(year, 12, 31)
        for year in (
            1,
            1899,
            1907,
            1908,
            1924,
            1925,
            1964,
            1965,
            1994,
            1995,
            2013,
            2014,
            2026,
        )
    ),
    datetime(2004, 2, 29, 12),
    datetime(2004, 3, 1, 6),
    datetime(2004, 2, 28, 12),
    datetime(2006, 3, 10, 2, 30),
    datetime(2003, 3, 10, 3),
    datetime(2009, 3, 1, 12),
]

BAD_TIMES = [
    *(
        "0000-01-01",
        "2023-02-29",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01Z",
        "2024-1-1",
        "20240230",
    ),
    *(
        "2024-01-01 10:00",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00  Z",
        "２０２４-01-01",
        "today",
    ),
    *(
        "3/10/2024 02:30",
        "13/1/2024",
        "1/1/0000",
        "1/2/2024 24:00",
        "1/2/2024 10:60",
        "02/29/2024",
        "20240704",
    ),
    *(
        "Jul 4, 2024",
        "JUL 4, 2024",
        "Jux 4, 2024",
        "Feb 30, 2024",
        "Jul  4, 2024",
        "00000101",
    ),
]
BAD_NUMBERS = [
    *(
        "zero",
        "Zero",
        "1e3",
        "1,50",
        ".",
        "+",
        "--1",
        "1.2.3",
        "١٢",
        "inf",
        "1 2",
        "-1",
        "-01.00",
        "1.5",
        ".0",
        "5.",
    ),
    *(
        "+.5",
        "0.00005",
        "-0.00005",
        "0.0000499999",
        "99999999999999.99995",
        "9223372036854775808",
        "0" * 50 + "7",
    ),
]
GENDERS = [
    "male",
    "Non-Binary",
    "non\nbinary",
    "binary non",
    "NOT_LISTED",
    "not specified",
    "Prefer not to say",
    "not",
]
CSV_FIELDS = [
    "a",
    "",
    " ",
    "NA",
    '"NA"',
    '""',
    '"a,b"',
    '"a""b"',
    'a"b',
    '"open',
    '"a"b',
    ' "a"',
    '"\\"',
    '""""',
    "é😀",
]


def generate_edge_case_tables(
    seed: int = 7, receipts: int = 400, null_share: float = 0.07
) -> dict[str, list]:
    """Generate all tables for a data directory, with nulls, duplicates and conflicting values throughout."""
    generator = _DataGenerator(seed, null_share)
    product_export = generator.export(generator.products(150))
    return {
        "stored_transactions": generator.transactions(range(receipts)),
        "stored_users": generator.users(70)
        + [{"id": f"default {n}", "birth_date": "1970-01-01"} for n in range(10)],
        "stored_products": generator.products(90)
        + [{"barcode": 999_999, "brand": brand} for brand in ("UNSOLD", None)],
        "transaction_export": generator.export(
            generator.transactions(range(receipts * 4 // 5, receipts * 9 // 5))
        ),
        "user_export": generator.export(generator.users(90)),
        "product_export": product_export,
        "conflict_labels": [
            (row[0], generator.chance(0.5))
            for row in product_export
            if generator.chance(0.7)
        ],
        "transaction_csv_lines": generator.csv_lines(400),
    }


def generate_skewed_tables() -> dict[str, list]:
    """Awkward tables in which a receipt, a user, a barcode and a repeated row each hold a third of the lines."""
    tables = generate_edge_case_tables(seed=11, receipts=700)
    generator = _DataGenerator(13)
    n_rows = len(tables["stored_transactions"])
    scan = (_make_receipt_id(600), TIMESTAMPS[0], TIMESTAMPS[0], STORES[0], USER_IDS[0])
    hot_key_rows = [
        (
            *scan,
            generator.pick(range(1000)),
            generator.pick(AMOUNTS),
            generator.pick(AMOUNTS),
        )
        for _ in range(n_rows)
    ]
    conflicting_rows = [
        (scan[0], None, generator.moment(), None, generator.pick(USER_IDS), 1, "1", "1")
        for _ in range(40)
    ]
    duplicate_rows = [
        (
            _make_receipt_id(601),
            TIMESTAMPS[1],
            TIMESTAMPS[1],
            STORES[1],
            USER_IDS[1],
            3,
            "1",
            "2",
        )
    ] * n_rows
    tables["stored_transactions"] += hot_key_rows + conflicting_rows + duplicate_rows
    tables["transaction_export"] += generator.export(
        hot_key_rows + conflicting_rows + duplicate_rows, first_line=10**6
    )
    return tables


def _make_receipt_id(number: int) -> str:
    return (
        f"{number:08d}-aaaa-bbbb-cccc-dddddddddddd"
        if number % 17
        else f"short-{number}"
    )


class _DataGenerator:
    def __init__(self, seed: int, null_share: float = 0.07) -> None:
        self.random = random.Random(seed)
        self.null_share = null_share

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values):
        return None if self.chance(self.null_share) else self.random.choice(values)

    def moment(self) -> datetime | None:
        timestamp = self.pick(TIMESTAMPS)
        return timestamp and timestamp + self.random.choice(TIME_OFFSETS)

    def copies(self, row: tuple, conflicting_row: tuple) -> list[tuple]:
        """Return one to three copies of `row`, with occasional fields set to null or taken from `conflicting_row`."""
        return [
            tuple(
                self.random.choices(pair + (None,), (30, 1, 2))[0]
                for pair in zip(row, conflicting_row, strict=True)
            )
            for _ in range(self.random.choice((1, 1, 2, 3)))
        ]

    def transactions(self, receipt_numbers: range) -> list[tuple]:
        rows, line_items = [], []
        for receipt_id in map(_make_receipt_id, receipt_numbers):
            scan, conflicting_scan = (
                (
                    receipt_id,
                    self.pick(TIMESTAMPS),
                    self.moment(),
                    self.pick(STORES),
                    self.pick(USER_IDS),
                )
                for _ in range(2)
            )
            if self.chance(0.15):
                line_items = [
                    self.rescanned(line_item, scan) for line_item in line_items
                ]
            else:
                line_items = []
                for _ in range(self.random.choice((1, 1, 2, 5))):
                    barcode = self.pick(BARCODES[:12] if self.chance(0.5) else BARCODES)
                    item, conflicting_item = (
                        (barcode, self.pick(AMOUNTS), self.pick(AMOUNTS))
                        for _ in range(2)
                    )
                    line_items += self.copies(
                        scan + item, conflicting_scan + conflicting_item
                    )
            rows += line_items
        self.random.shuffle(rows)
        return rows

    def rescanned(self, line_item: tuple, scan: tuple) -> tuple:
        """Copy `line_item` with the receipt ID and scan time of `scan`, and a user ID picked from either."""
        return (
            scan[0],
            line_item[1],
            scan[2],
            line_item[3],
            self.pick([line_item[4], scan[4]]),
            *line_item[5:],
        )

    def users(self, count: int) -> list[tuple]:
        def make_user() -> tuple:
            created_at = self.random.choice(TIMESTAMPS) - timedelta(
                days=self.random.choice((0, 183, 183, 183, 2000))
            )
            identity = (self.pick(USER_IDS), created_at, self.pick(BIRTH_DATES))
            return (
                *identity,
                self.pick(["NY", "ny", ""]),
                self.pick(["en", "es"]),
                self.pick(GENDERS),
            )

        return [
            row for _ in range(count) for row in self.copies(make_user(), make_user())
        ]

    def products(self, count: int) -> list[tuple]:
        def make_product() -> tuple:
            details = (
                self.pick(["Mild", "Hot"]),
                self.pick(["ACME", "Acme"]),
                self.pick(BRAND_VALUES),
                self.pick(BARCODES),
            )
            return *self.random.choice(CATEGORIES), *details

        return [
            row
            for _ in range(count)
            for row in self.copies(make_product(), make_product())
        ]

    def export(self, rows: list[tuple], first_line: int = -5) -> list[tuple]:
        """Serialize rows as dirty strings, assign non-consecutive line numbers and randomize their order."""
        numbered_rows = [
            (first_line + 3 * index, *map(self.cell, row))
            for index, row in enumerate(rows)
        ]
        self.random.shuffle(numbered_rows)
        return numbered_rows

    def cell(self, value: object) -> str | None:
        if value is None:
            text = self.pick(MISSING_TOKENS)
        elif isinstance(value, datetime):
            tz_suffix = self.random.choice(("", "Z", " Z", " UTC", "+02:00", " -05:30"))
            text = (
                self.pick(BAD_TIMES)
                if self.chance(0.07)
                else value.isoformat(self.random.choice(" T")) + tz_suffix
            )
        elif isinstance(value, int):
            variants = (f"{value}", f"{value:05}", f"{value}.0")
            text = (
                self.pick(BAD_NUMBERS)
                if self.chance(0.07)
                else self.random.choice(variants)
            )
        else:
            text = (
                self.pick(BAD_NUMBERS)
                if value in AMOUNTS and self.chance(0.15)
                else value
            )
        return text and self.padding() + text + self.padding()

    def padding(self) -> str:
        return "".join(
            self.random.choices(WHITE_SPACE, k=self.random.choice((0, 0, 0, 1, 2)))
        )

    def csv_lines(self, count: int) -> list[tuple]:
        def make_line() -> str:
            fields = CSV_FIELDS if self.chance(0.4) else CSV_FIELDS[:9]
            return ",".join(
                self.random.choices(
                    fields, k=self.random.choice((0, 1, 1, 3, 7, 8, 8, 8, 9))
                )
            )

        return [
            (2 * index, f"file {index**2 // 9000}.csv", make_line())
            for index in range(count)
        ]
