"""Tests that compare job output with hand-calculated results on small synthetic datasets, without SQL queries."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, write_data_folder
from tillroll.jobs import all_jobs

DIPS = "Dips & Salsa"

STORED_PRODUCTS = [
    ("Snacks", DIPS, "Salsa", None, "ACME", "ZESTY", 1),
    ("Snacks", DIPS, "Hummus", None, "ACME", "ZESTY", 2),
    ("Snacks", DIPS, "Guacamole", None, None, "VERDE", 3),
    ("Snacks", DIPS, "Guacamole", None, None, "VERDE", 3),
    ("Snacks", None, None, None, None, None, 4),
    ("Drinks", "Tea", None, None, None, "LEAF", 5),
    ("Snacks", DIPS, "Salsa", None, None, "ROJO", 6),
]
STORED_USERS = [
    ("ann", "2021-03-01", "1980-01-01", "NY", None, None),
    ("ann", "2023-12-31", "1980-01-01", "CA", None, None),
    ("kid", "2023-12-15", "2010-01-01", None, None, None),
    ("idle", "2023-12-01", None, None, None, None),
]
STORED_TRANSACTIONS = [
    ("r1", None, "2024-01-30", None, "ann", 1, "2", "6"),
    ("r1", None, "2024-01-30", None, "ann", 4, "1", "1"),
    # The only purchase of barcode 3 by a known user has a quantity of zero.
    ("r2", None, "2024-03-01", None, "ann", 3, "0", "2"),
    ("r3", None, "2024-01-31", None, "guest", 3, "1", "5"),
    (None, None, "2024-02-01", None, "guest", 2, "1", "3"),
    ("r4", None, "2024-02-01", None, "kid", 1, "1", None),
    ("r5", None, None, None, None, 6, "4", "8"),
    ("r6", None, "2024-01-30", None, "ann", 9, "1", "10"),
    ("r7", None, "2024-02-01", None, "kid", None, "1", "15"),
]
TRANSACTION_EXPORT = [
    (1, "a", None, None, "MART", None, "1", "zero", "4"),
    (2, " a", None, None, "MART", None, "01", "2", None),
    (3, "a", None, None, "MART", None, "2", "0.5", "1"),
    (4, "b", None, None, "MART", None, None, "-1", "-3"),
    (5, "b", None, None, " Mart", None, "N/A", "1,5", "2"),
]
USER_EXPORT = [
    (1, "ann", None, "1907-12-31", None, None, "Non-Binary"),
    (2, "new", None, "2007-01-01", None, None, None),
    (3, "new", None, "2007-01-01", None, None, None),
    (4, "kid", None, "long ago", None, None, None),
]
PRODUCT_EXPORT = [
    (1, None, None, None, "Hot", None, "ZESTY", "1"),
    (2, None, None, None, None, None, "ZESTY", "3"),
    (3, None, None, None, None, None, "NA", "7"),
    (4, None, None, None, None, None, "ZESTY", "-1"),
]

EXPECTED_ACTIVITY = [
    (
        "ann",
        datetime(2021, 3, 1),
        4,
        3,
        0,
        19.0,
        datetime(2024, 1, 30),
        datetime(2024, 3, 1),
        1065.0,
    ),
    (
        "kid",
        datetime(2023, 12, 15),
        2,
        2,
        0,
        15.0,
        datetime(2024, 2, 1),
        datetime(2024, 2, 1),
        48.0,
    ),
    ("idle", datetime(2023, 12, 1), 0, 0, 0, None, None, None, None),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("worked"),
        stored_products=STORED_PRODUCTS,
        stored_users=STORED_USERS,
        stored_transactions=STORED_TRANSACTIONS,
        transaction_export=TRANSACTION_EXPORT,
        user_export=USER_EXPORT,
        product_export=PRODUCT_EXPORT,
    )
    return lambda job_name: all_jobs()[job_name](spark, data_dir)


def test_rescanned_receipts_reference_first_scan_with_same_content(spark, tmp_path):
    scans = [
        ("b", "10:00:00", "ann"),
        ("a", "10:01:30.5", "ann"),
        ("c", "11:00:00", "bob"),
    ]
    transactions = [
        (receipt_id, None, f"2024-01-01 {scan_time}", "MART", user_id, 1, "1", "2")
        for receipt_id, scan_time, user_id in scans
    ]
    transactions += [
        transactions[0],
        ("d", None, None, "MART", None, 1, "1", "2"),
        ("e", None, None, "MART", "ann", 1, "1", "3"),
    ]
    actual_df = all_jobs()["rescanned_receipts"](
        spark, write_data_folder(tmp_path, stored_transactions=transactions)
    )
    assert_same_rows(
        actual_df,
        [
            ("a", "b", 1, True, 90.5),
            ("c", "b", 1, False, 3600.0),
            ("d", "b", 1, False, None),
        ],
    )


def test_category_with_two_parents_is_reported_as_conflict(spark, tmp_path):
    parents = ["Snacks", "Snacks", "Drinks", None]
    products = [
        {"category_1": parent, "category_2": "Nuts", "category_3": "Salted"}
        for parent in parents
    ]
    products += [{"category_3": parent, "category_4": "Hot"} for parent in ("b", "B")]
    assert_same_rows(
        all_jobs()["category_tree_conflicts"](
            spark, write_data_folder(tmp_path, stored_products=products)
        ),
        [(2, "Nuts", "Snacks", 2, 2 / 3, True), (2, "Nuts", "Drinks", 1, 1 / 3, False)]
        + [(4, "Hot", "B", 1, 0.5, True), (4, "Hot", "b", 1, 0.5, False)],
    )


def test_prices_above_five_times_or_below_one_fifth_of_median_are_outliers(
    spark, tmp_path
):
    sales = (
        [(1, sale) for sale in ["4"] * 6 + ["20", "20.02", "0.8", "0.78"]]
        + [(2, "4")] * 8
        + [(2, "999")]
    )
    transactions = [
        ("r", None, None, "MART", None, barcode, "2", sale) for barcode, sale in sales
    ]
    assert_same_rows(
        all_jobs()["unit_price_outliers"](
            spark, write_data_folder(tmp_path, stored_transactions=transactions)
        ),
        [
            ("r", "MART", 1, Decimal(2), Decimal(sale), price, 2.0)
            for sale, price in (("20.02", 10.01), ("0.78", 0.39))
        ],
    )


def test_placeholder_birth_date_requires_ten_accounts(spark, tmp_path):
    birth_dates = (
        ["1970-01-01"] * 9
        + ["1970-01-01 08:00:00", "1970-05-05", "1970-06-06"]
        + ["2000-01-01"] * 9
    )
    users = [
        {"id": f"user {i}", "birth_date": birth_date}
        for i, birth_date in enumerate(birth_dates)
    ]
    actual_df = all_jobs()["placeholder_birth_dates"](
        spark, write_data_folder(tmp_path, stored_users=users + users[-1:])
    )
    assert_same_rows(actual_df, [(date(1970, 1, 1), 10, 2 / 364, "Generation X")])


def test_null_profile_counts_nulls_per_column(run):
    null_counts = {
        "id": 0,
        "created_date": 0,
        "birth_date": 1,
        "state": 2,
        "language": 4,
        "gender": 4,
    }
    expected = [
        ("users", column, 4, count, count / 4) for column, count in null_counts.items()
    ]
    assert_same_rows(run("null_profile").where("table_name = 'users'"), expected)


def test_rolling_active_users_at_window_boundaries(run):
    expected = [
        (date(2024, 1, 30), 1, 1, 1, 1.0),
        (date(2024, 2, 1), 2, 3, 3, 2 / 3),
        (date(2024, 2, 5), 0, 3, 3, 0.0),
        (date(2024, 2, 6), 0, 2, 3, 0.0),
        (date(2024, 2, 28), 0, 0, 3, 0.0),
        (date(2024, 2, 29), 0, 0, 2, 0.0),
        (date(2024, 3, 1), 1, 1, 3, 1 / 3),
    ]
    actual_df = run("rolling_active_users")
    assert_same_rows(
        actual_df.where(actual_df.scan_day.isin([row[0] for row in expected])), expected
    )


def test_delivery_drift_for_numeric_categorical_and_all_null_columns(run):
    assert_same_rows(
        run("delivery_drift").where(
            "column_name IN ('final_sale', 'brand', 'store_name')"
        ),
        [
            ("transactions", "final_sale", 1 / 5 - 1 / 9, 0.5, 1 - 3 / 8),
            ("products", "brand", 1 / 4 - 1 / 7, 0.0, 2 / 3),
            ("transactions", "store_name", -1.0, 1.0, None),
        ],
    )
