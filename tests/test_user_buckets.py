"""Tests that bucketing transactions and users by user ID avoids shuffles without changing results."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    stopping_at_commit,
    collect_tuples,
)
from tillroll.plans import star
from tillroll.plans.reports.bucketed import build_bucketed_reports
from tillroll.plans.reports.self_service import enrich
from tillroll.plans.reports.totals import ReportTotals
from tillroll.plans.shoppers.activity import account_activity
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.sources.user_buckets import UserBuckets


@pytest.fixture(scope="module")
def data(spark, skewed):
    return DataFolder(spark, skewed)


@pytest.fixture(scope="module")
def buckets(spark, data, tmp_path_factory):
    user_buckets = UserBuckets(
        Table(spark, str(tmp_path_factory.mktemp("buckets") / "it's 100% odd"))
    )
    user_buckets.replace(data.transactions, data.users)
    return user_buckets


def get_operators_after_bucketed_scans(df: DataFrame) -> list[list[str]]:
    """Return the physical operators downstream of each bucketed transaction scan, in execution order."""

    def walk_plan(node, ancestors: list[str]) -> Iterator[list[str]]:
        operator = node.simpleString(1000)
        if operator.startswith("FileScan") and "user_id" in operator:
            assert "Bucketed: true" in operator
            yield ancestors
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i), [operator, *ancestors])

    return list(walk_plan(df._jdf.queryExecution().executedPlan().initialPlan(), []))


def test_only_hot_users_are_stored_separately(data, buckets):
    hot_user_counts = dict(
        collect_tuples(buckets.crowded.transactions.groupBy("user_id").count())
    )
    assert (
        len(hot_user_counts) == 2
        and min(hot_user_counts.values()) > data.transactions.count() / 4
    )
    assert {
        user_id for (user_id,) in collect_tuples(buckets.crowded.users.select("id"))
    } <= set(hot_user_counts)
    assert_same_rows(
        buckets.per_user(lambda transactions, users: transactions), data.transactions
    )
    assert_same_rows(buckets.per_user(lambda transactions, users: users), data.users)


@pytest.mark.parametrize(
    "compute",
    [
        account_activity,
        lambda transactions, users: star.join_users(transactions, users),
    ],
)
def test_join_and_group_by_user_do_not_shuffle(without_broadcast, buckets, compute):
    operators = [
        operator
        for path in get_operators_after_bucketed_scans(
            compute(**buckets.ordinary._asdict())
        )
        for operator in path
    ]
    assert any("SortMergeJoin" in operator for operator in operators) and not any(
        "Exchange" in operator for operator in operators
    )


def test_reports_shuffle_only_aggregates(without_broadcast, data, buckets):
    paths = [
        operators
        for df in ReportTotals.of(*buckets.ordinary, data.products)
        for operators in get_operators_after_bucketed_scans(df)
    ]
    assert len(paths) == 4
    for operators in paths:
        pre_shuffle_plan = " ".join(operators).partition("Exchange")[0]
        assert "HashAggregate" in pre_shuffle_plan
        assert all(
            operator in pre_shuffle_plan
            for operator in operators
            if operator.startswith("SortMergeJoin [user_id")
        )


def test_results_match_unbucketed_tables(without_broadcast, data, buckets):
    for report, df in build_bucketed_reports(buckets, data.products).items():
        assert_same_rows(df, report.run(data))
    enriched_df = buckets.per_user(partial(enrich, products=data.products))
    assert_same_rows(enriched_df, enrich(data.transactions, data.users, data.products))


def test_bucketing_is_restored_when_catalog_tables_are_missing(
    spark, without_broadcast, data, buckets
):
    for table in spark.catalog.listTables(pattern="tillroll_buckets_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = UserBuckets(Table(spark, buckets.table.location))
    assert get_operators_after_bucketed_scans(
        account_activity(**reopened.ordinary._asdict())
    )
    assert_same_rows(
        reopened.per_user(account_activity),
        account_activity(data.users, data.transactions),
    )


def test_failed_replace_preserves_existing_buckets(data, buckets):
    with stopping_at_commit(buckets.table), pytest.raises(SimulatedJobFailure):
        buckets.replace(data.transactions.where(F.lit(False)), data.users, buckets=3)
    assert (
        buckets.per_user(lambda transactions, users: transactions).count()
        == data.transactions.count()
    )
