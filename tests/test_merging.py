"""Tests that merges rewrite only affected partitions, recover from failure and apply each delivery exactly once."""

from __future__ import annotations

import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    query,
    stopping_at_commit,
    collect_tuples,
)
from tillroll.plans.merging.dimensions import (
    apply_product_delivery,
    apply_user_delivery,
)
from tillroll.plans.merging.history import (
    apply_transaction_delivery,
    monthly_brand_sales,
    refresh_brand_sales,
    with_latest_outcomes,
)
from tillroll.plans.merging.ledger import Delivery
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table, month_partition
from tillroll.specs import PRODUCTS, TRANSACTIONS, USERS
from tillroll.statements import load_statement

MERGE_FUNCTIONS = {
    PRODUCTS: apply_product_delivery,
    USERS: apply_user_delivery,
    TRANSACTIONS: apply_transaction_delivery,
}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def rejects(spark, tmp_path):
    return Table(spark, str(tmp_path / "rejects"))


def lines(*purchases: tuple[str, int, int]) -> list[dict]:
    """Build one transaction row per (receipt_id, month, sale) tuple."""
    return [
        {
            "line_no": line_no,
            "receipt_id": receipt_id,
            "barcode": 1,
            "final_quantity": 1,
            "final_sale": sale,
        }
        | dict.fromkeys(["purchase_date", "scan_date"], f"2024-{month:02}-15")
        for line_no, (receipt_id, month, sale) in enumerate(purchases)
    ]


def make_delivery(spark, *purchases: tuple[str, int, int]) -> Delivery:
    return Delivery.fingerprinted(
        make_dataframe(spark, TRANSACTIONS.delivery_schema, lines(*purchases)),
        TRANSACTIONS,
    )


@pytest.mark.parametrize("spec", MERGE_FUNCTIONS, ids=lambda spec: spec.name)
def test_merge_is_atomic_and_idempotent(spark, awkward, tmp_path, table, rejects, spec):
    data = DataFolder(spark, awkward)
    merge = MERGE_FUNCTIONS[spec]
    table.replace(
        data.stored(spec),
        month_partition("scan_date") if spec is TRANSACTIONS else None,
    )
    delivery = Delivery.fingerprinted(data.export(spec), spec)

    with stopping_at_commit(table), pytest.raises(SimulatedJobFailure):
        merge(table, delivery, rejects)
    assert_same_rows(table.read(), data.stored(spec))

    merge(table, delivery, rejects)
    merged_df = table.read().select(spec.columns)
    mtimes = get_file_mtimes(tmp_path)
    null_key_lines = query(
        awkward,
        f"SELECT line_no FROM ({load_statement(f'clean_{spec.name}')}) WHERE {spec.entity} IS NULL",
    )
    rejected_df = rejects.read().drop("delivery_id")
    assert_same_rows(
        rejected_df.where("line_no IS NOT NULL"),
        [r for r in collect_tuples(delivery.rows) if r[:1] in null_key_lines],
    )
    assert rejected_df.where("line_no IS NULL").count() == (
        data.users.where("id IS NULL").count() if spec is USERS else 0
    )

    merge(table, Delivery.fingerprinted(delivery.rows.repartition(3), spec), rejects)
    assert get_file_mtimes(tmp_path) == mtimes
    merge(
        table, Delivery(delivery.rows, spec, "the same rows under another id"), rejects
    )
    assert_same_rows(table.read().select(spec.columns), merged_df)


def test_rewrites_only_affected_month_partitions(spark, table, rejects):
    existing_df = make_dataframe(
        spark,
        TRANSACTIONS.schema,
        lines(("quiet", 1, 1), ("moves", 2, 2), ("stays", 3, 3)),
    )
    table.replace(existing_df, month_partition("scan_date"))
    original_segments = set(table.segments())

    apply_transaction_delivery(
        table, make_delivery(spark, ("moves", 3, 20), ("new", 4, 4)), rejects
    )
    assert {
        segment.partition: segment in original_segments for segment in table.segments()
    } == {
        "2024-01-01": True,
        "2024-03-01": False,
        "2024-04-01": False,
    }
    outcomes = {
        "quiet": "kept",
        "stays": "kept",
        "moves": "replaced",
        "new": "inserted",
    }
    assert_same_rows(
        with_latest_outcomes(table).select("receipt_id", "outcome"), outcomes.items()
    )

    apply_transaction_delivery(table, make_delivery(spark, ("stays", 3, 30)), rejects)
    outcomes = dict.fromkeys(outcomes, "kept") | {"stays": "replaced"}
    assert_same_rows(
        with_latest_outcomes(table).select("receipt_id", "outcome"), outcomes.items()
    )


def test_incremental_summary_refresh_matches_full_rebuild(
    spark, tmp_path, table, rejects
):
    products = make_dataframe(
        spark, PRODUCTS.schema, [{"barcode": 1, "brand": "A"}] * 2
    )
    existing_df = make_dataframe(
        spark,
        TRANSACTIONS.schema,
        lines(("quiet", 1, 1), ("moves", 2, 2), ("stays", 3, 3)),
    )
    summary = Table(spark, str(tmp_path / "summary"))
    table.replace(existing_df, month_partition("scan_date"))
    summary.replace(
        monthly_brand_sales(existing_df, products), month_partition("purchase_month")
    )
    january_segment = summary.segments()[0]

    first = make_delivery(spark, ("moves", 3, 20), ("new", 4, 4))
    second = make_delivery(spark, ("new", 5, 5))
    for delivery in (first, first, second, first):
        refresh_brand_sales(summary, table, delivery, products)
        apply_transaction_delivery(table, delivery, rejects)
        assert_same_rows(summary.read(), monthly_brand_sales(table.read(), products))
    assert january_segment in summary.segments()
    assert [segment.partition for segment in summary.segments()] == [
        "2024-01-01",
        "2024-03-01",
        "2024-05-01",
    ]

    merged_delivery = make_delivery(spark, ("quiet", 1, 11))
    apply_transaction_delivery(table, merged_delivery, rejects)
    with pytest.raises(ValueError, match="before merging"):
        refresh_brand_sales(summary, table, merged_delivery, products)
    assert not merged_delivery.is_in(summary)
