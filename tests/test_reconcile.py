"""Tests for survivorship rules on hand-built duplicate groups and reconciliation invariants on edge-case data."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe, collect_tuples
from tillroll.operators import sizing
from tillroll.operators.reconcile import (
    keep_conflicting_versions,
    reconcile_entities,
    reconcile_items,
    trace_reconciliation,
)
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import PRODUCTS, TABLES, TRANSACTIONS, USERS

ITEM_COLUMNS = ["barcode", "final_quantity", "final_sale"]


def cleaned(spark, spec, rows):
    return make_dataframe(
        spark,
        f"line_no bigint, {spec.schema}",
        [{"line_no": n, **row} for n, row in enumerate(rows)],
    )


def receipt(spark, items):
    return cleaned(
        spark,
        TRANSACTIONS,
        [
            {"receipt_id": "r", **dict(zip(ITEM_COLUMNS, item, strict=True))}
            for item in items
        ],
    )


@pytest.mark.parametrize(
    ("items", "survivor"),
    [
        pytest.param([(1, 1, 3), (1, 1, 3)], (1, 1, 3), id="equal copies"),
        pytest.param(
            [(1, None, 3), (1, 1, None)], (1, 1, 3), id="copies complete each other"
        ),
        pytest.param(
            [(1, 1, 3), (1, 2, None)],
            (1, 2, None),
            id="the last wins a conflict with its gaps",
        ),
        pytest.param(
            [(None, 1, None), (1, None, 3)], (1, 1, 3), id="a missing barcode is filled"
        ),
        pytest.param(
            [(2, None, 4), (1, None, 3), (1, 1, None), (2, 1, None)],
            (2, 1, 4),
            id="items merge first",
        ),
    ],
)
def test_reconcile_entities_deduplicates_receipt(spark, items, survivor):
    assert collect_tuples(
        reconcile_entities(receipt(spark, items), TRANSACTIONS).select(ITEM_COLUMNS)
    ) == [survivor]


def test_reconcile_items_keeps_one_row_per_item(spark):
    df = receipt(
        spark, [(1, None, 3), (2, 1, 4), (1, 1, None), (2, 5, None), (None, 1, 1)]
    )
    actual = collect_tuples(
        reconcile_items(df, TRANSACTIONS)
        .orderBy("line_no")
        .select(*ITEM_COLUMNS, "copies", "conflicted")
    )
    assert actual == [
        (1, 1, 3, 2, False),
        (2, 5, None, 2, True),
        (None, 1, 1, 1, False),
    ]


def test_only_entities_with_duplicates_are_replaced(spark):
    users = [
        {"id": "twice", "created_date": "2020-01-01", "state": "NY"},
        {"id": "twice", "created_date": "2020-01-01", "language": "en"},
        {"id": "twice", "created_date": "2021-01-01", "state": "TX"},
        {"id": "apart", "created_date": "2020-01-01"},
        {"id": "apart", "created_date": "2021-01-01"},
        {"state": "OR"},
        {"state": "OR"},
    ]
    df = cleaned(spark, USERS, users)
    assert_same_rows(
        reconcile_entities(df, USERS).select("id", "state", "language", "reconciled"),
        [
            ("twice", "NY", "en", True),
            *[("apart", None, None, False), (None, "OR", None, False)] * 2,
        ],
    )
    assert collect_tuples(
        trace_reconciliation(df, USERS)
        .orderBy("line_no")
        .select("fate", "lost_columns")
    ) == [
        *[("absorbed", "")] * 2,
        ("dropped_unflagged", "created_date,state"),
        *[("untouched", "")] * 4,
    ]


def test_conflicting_barcode_keeps_all_versions_without_filling_nulls(spark):
    df = cleaned(
        spark,
        PRODUCTS,
        [{"barcode": 1, "brand": brand} for brand in ("A", "B", "A", None)],
    )
    versions_df = keep_conflicting_versions(df, PRODUCTS).select(
        "line_no", "brand", "copies", "conflicted"
    )
    assert_same_rows(
        versions_df, [(2, "A", 2, True), (1, "B", 1, True), (3, None, 1, True)]
    )


@pytest.mark.parametrize("spec", TABLES, ids=lambda spec: spec.name)
def test_reconciliation_invariants(spark, awkward, spec):
    df = DataFolder(spark, awkward).cleaned(spec)
    reconciled_df = reconcile_entities(df, spec)
    assert_same_rows(
        reconciled_df.select(spec.entity).distinct(), df.select(spec.entity).distinct()
    )

    reordered_df = df.repartition(5, "line_no").sortWithinPartitions(F.desc("line_no"))
    assert_same_rows(reconcile_entities(reordered_df, spec), reconciled_df)

    reloaded_df = cleaned(
        spark,
        spec,
        [
            dict(zip(reconciled_df.columns, row, strict=True))
            for row in collect_tuples(reconciled_df)
        ],
    )
    assert_same_rows(
        reconcile_entities(reloaded_df, spec).select(spec.columns),
        reconciled_df.select(spec.columns),
    )

    untouched_df = trace_reconciliation(df, spec).where("fate = 'untouched'")
    assert untouched_df.count() == reconciled_df.where("NOT reconciled").count()
    for operator in (reconcile_items, keep_conflicting_versions):
        assert collect_tuples(operator(df, spec).agg(F.sum("copies"))) == [
            (df.count(),)
        ]


def get_max_receipts_per_task(spark, operator, num_receipts: int) -> int:
    """Run an operator on receipts that each appear twice and return the largest receipt count in any task.

    The target task size is 200 rows, or 100 receipts.
    """
    df = cleaned(
        spark,
        TRANSACTIONS,
        [{"receipt_id": f"r{line_no // 2}"} for line_no in range(2 * num_receipts)],
    )
    with patch.object(sizing, "_ROWS_PER_TASK", 200):
        assignments = set(
            collect_tuples(
                operator(df, TRANSACTIONS).select(F.spark_partition_id(), "receipt_id")
            )
        )
    assert len(assignments) == num_receipts
    return max(Counter(partition_id for partition_id, _ in assignments).values())


@pytest.mark.parametrize("receipts", [1000, 4000])
def test_trace_reconciliation_bounds_task_size_as_input_grows(spark, receipts):
    assert get_max_receipts_per_task(spark, trace_reconciliation, receipts) < 150


@pytest.mark.parametrize("receipts", [1000, 4000])
def test_reconcile_entities_bounds_task_size_as_input_grows(spark, receipts):
    assert get_max_receipts_per_task(spark, reconcile_entities, receipts) < 150
