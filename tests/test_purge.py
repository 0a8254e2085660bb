"""Tests for purging underage accounts from a store of synthetic data."""

from __future__ import annotations

import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    stopping_at_commit,
    collect_tuples,
)
from tillroll.plans.loading.store import Store
from tillroll.plans.merging.purge import purge_store
from tillroll.specs import TRANSACTIONS, USERS

ACCOUNTS = [
    ("early", "2023-04-30 23:59:59", "2010-05-01"),
    ("on time", "2023-05-01", "2010-05-01"),
    # Turns 13 at noon on 1 March 2021, so only an earlier scan identifies this account as underage.
    ("leap", "2021-03-01 12:00:00", "2008-02-29 12:00:00"),
    ("twice", "2020-01-01", None),
    ("twice", None, "2012-01-01"),
    ("undated", "2020-01-01", None),
    (None, "2020-01-01", "2019-01-01"),
]
SCANS = [
    ("leap", "2021-03-01 11:59:59", "2"),
    ("leap", "2024-01-01", "3.5"),
    ("twice", None, None),
    ("on time", None, "1"),
    ("stranger", "2000-01-01", "1"),
    (None, "2000-01-01", "1"),
]
EXPECTED_AUDIT = [
    ("early", True, 0, 1, 0, 0, 0.0),
    ("on time", False, 1, 0, 1, 0, 0.0),
    ("leap", True, 0, 1, 0, 2, 5.5),
    ("twice", True, 0, 2, 0, 1, 0.0),
    ("undated", False, 1, 0, 0, 0, 0.0),
    ("stranger", False, 0, 0, 1, 0, 0.0),
    (None, False, 1, 0, 1, 0, 0.0),
]


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path))
    transactions = [
        ("one receipt", None, scan_date, None, user_id, 1, "1", sale)
        for user_id, scan_date, sale in SCANS
    ]
    seeded_store.table(USERS).replace(
        make_dataframe(
            spark, USERS.schema, [(*row, None, None, None) for row in ACCOUNTS]
        )
    )
    seeded_store.table(TRANSACTIONS).replace(
        make_dataframe(spark, TRANSACTIONS.schema, transactions)
    )
    return seeded_store


@pytest.mark.parametrize(
    ("spec", "after"), [(TRANSACTIONS, False), (TRANSACTIONS, True), (USERS, True)]
)
def test_interrupted_purge_resumes_with_original_decisions(
    spark, tmp_path, store, spec, after
):
    with stopping_at_commit(store.table(spec), after), pytest.raises(
        SimulatedJobFailure
    ):
        purge_store(spark, store.location)
    assert_same_rows(purge_store(spark, store.location), EXPECTED_AUDIT)
    assert_same_rows(store.users.select("id"), [("on time",), ("undated",), (None,)])
    assert_same_rows(
        store.transactions.select("user_id"), [("on time",), ("stranger",), (None,)]
    )
    assert store.transactions.columns == TRANSACTIONS.columns

    mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(purge_store(spark, store.location), EXPECTED_AUDIT)
    assert get_file_mtimes(tmp_path) == mtimes


def test_higher_min_age_triggers_new_purge(spark, store):
    purge_store(spark, store.location)
    audit = purge_store(spark, store.location, min_age=16)
    assert collect_tuples(audit.where("purged")) == [("on time", True, 0, 1, 0, 1, 1.0)]
