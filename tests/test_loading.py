"""Tests for load side outputs, failure recovery, idempotency and strict mode."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    query,
    recording_plans,
    stopping_at_commit,
    collect_tuples,
    write_data_folder,
)
from tillroll.jobs import all_jobs
from tillroll.operators import sizing
from tillroll.plans.loading.screening import (
    InvalidDelivery,
    parse_csv_lines,
    split_off_invalid_rows,
)
from tillroll.plans.loading.store import (
    Store,
    export_csv_delivery,
    ensure_store,
    ingest_csv_folder,
)
from tillroll.plans.reports.self_service import enriched_transactions, sql_text_report
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.specs import TABLES, TRANSACTIONS, USERS
from tillroll.statements import load_statement


@pytest.fixture
def data(spark, awkward):
    return DataFolder(spark, awkward)


def test_ensure_store_resumes_after_failure_and_is_idempotent(spark, data, tmp_path):
    source = export_csv_delivery(data).location
    store = Store(spark, str(tmp_path))
    with stopping_at_commit(store.table(TRANSACTIONS)), pytest.raises(
        SimulatedJobFailure
    ):
        ensure_store(spark, source, store.location)
    assert store.missing() == [TRANSACTIONS]

    users_mtimes = get_file_mtimes(tmp_path / "users")
    ensure_store(spark, source, store.location)
    assert get_file_mtimes(tmp_path / "users") == users_mtimes

    store_mtimes = get_file_mtimes(tmp_path)
    reopened_store = ensure_store(spark, "a source that is gone", store.location)
    assert get_file_mtimes(tmp_path) == store_mtimes
    assert_same_rows(
        reopened_store.audit(), query(data.location, load_statement("build_store"))
    )
    for spec in TABLES:
        assert_same_rows(
            reopened_store.table(spec).read(),
            query(data.location, load_statement(f"ingest_{spec.name}")),
        )
    checks = [
        tuple(check.values())
        for spec in TABLES
        for check in reopened_store.table(spec).notes()["checks"]
    ]
    assert_same_rows(checks, query(data.location, load_statement("validate_columns")))


def test_load_logs_validation_failures_and_raises_in_strict_mode(
    spark, tmp_path, caplog
):
    store = Store(spark, str(tmp_path))
    for state in ("NY", "TX"):
        store.load(
            make_dataframe(
                spark,
                USERS.delivery_schema,
                [{"line_no": 7, "id": "short", "state": state}],
            ),
            USERS,
        )
    assert "1 in id from line 7" in caplog.text

    with pytest.raises(InvalidDelivery, match="birth_date"):
        invalid_df = make_dataframe(
            spark, USERS.delivery_schema, [{"line_no": 1, "birth_date": "long ago"}]
        )
        Store(spark, str(tmp_path), strict=True).load(invalid_df, USERS)
    assert collect_tuples(store.users.select("id", "state")) == [("short", "TX")]


def test_load_with_keep_items_retains_all_receipt_items(spark, data, tmp_path):
    store = Store(spark, str(tmp_path), keep_items=True)
    store.load(data.delivery(TRANSACTIONS), TRANSACTIONS)
    items = query(data.location, load_statement("reconcile_receipt_items"))
    assert_same_rows(store.transactions, [item[1:9] for item in items])


def test_splits_delivery_into_accepted_and_quarantined_rows(spark, data, tmp_path):
    accepted, quarantine = (
        Table(spark, str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    delivery = data.delivery(TRANSACTIONS)
    with pytest.raises(InvalidDelivery):
        split_off_invalid_rows(
            delivery, TRANSACTIONS, accepted, quarantine, strict=True
        )
    assert not accepted.exists() and not quarantine.exists()

    split_off_invalid_rows(delivery, TRANSACTIONS, accepted, quarantine)
    assert_same_rows(
        accepted.read(),
        data.cleaned(TRANSACTIONS).join(quarantine.read(), "line_no", "left_anti"),
    )

    valid_df = delivery.join(quarantine.read(), "line_no", "left_anti")
    split_off_invalid_rows(valid_df, TRANSACTIONS, accepted, quarantine, strict=True)
    assert quarantine.read().isEmpty()


def test_malformed_csv_lines_are_written_to_rejects_verbatim(spark, tmp_path):
    # Synthetic lines with unbalanced quotes.
    lines = [
        (1, "a.csv", '"header'),
        (2, "a.csv", '"open,1'),
        (3, "a.csv", "r,NA"),
        (4, "b.csv", "header"),
    ]
    rejects = Table(spark, str(tmp_path))
    raw_df = make_dataframe(
        spark, "line_no bigint, file_name string, line_text string", lines
    )
    parsed_df = parse_csv_lines(raw_df, TRANSACTIONS, rejects).select(
        "line_no", "malformed", "receipt_id", "purchase_date"
    )
    assert_same_rows(parsed_df, [(2, True, None, None), (3, False, "r", None)])
    assert collect_tuples(rejects.read()) == [lines[1]]


def test_last_file_by_name_takes_precedence_with_unusual_file_names(spark, tmp_path):
    file_names = ["", "../x", "_hidden", "a b.csv", "a.csv.gz", "é/:*"]
    lines = [
        (name, text)
        for n, name in reversed(list(enumerate(file_names)))
        for text in ("", f"r,,,,,,,{n}", f"own {n}")
    ]
    data_dir = write_data_folder(
        tmp_path, transaction_csv_lines=[(n, *line) for n, line in enumerate(lines)]
    )
    actual = ingest_csv_folder(spark, data_dir).selectExpr(
        "receipt_id", "int(final_sale)"
    )
    assert_same_rows(actual, [("r", 5), *((f"own {n}", None) for n in range(6))])


def test_enriched_transactions_are_partitioned_by_month_and_overwritten(
    spark, awkward, tmp_path
):
    assert (
        len(
            {
                enriched_transactions(spark, awkward, str(tmp_path)).count()
                for _ in range(2)
            }
        )
        == 1
    )
    table = Table(spark, str(tmp_path / "enriched_transactions"))
    for partition, month in (("2024-03-01", 3), ("undated", None)):
        assert collect_tuples(
            table.read([partition]).selectExpr("month(scan_date)").distinct()
        ) == [(month,)]


def test_sql_parameters_are_bound_as_literals(spark, awkward):
    # Simulated SQL injection attempt.
    assert sql_text_report(
        spark, awkward, parameters={"category": "x' OR '1' = '1"}
    ).isEmpty()
    sql = "SELECT DISTINCT brand FROM stored_products WHERE brand = :brand"
    assert collect_tuples(
        sql_text_report(spark, awkward, sql, {"brand": "O'MALLEY"})
    ) == [("O'MALLEY",)]


@pytest.mark.parametrize(
    "name",
    [
        "ingest_transactions",
        "build_store",
    ],
)
def test_reconciliation_partition_count_scales_with_delivery_size(
    spark, tmp_path, name
):
    for num_partitions in (12, 24):
        export_rows = [
            {"line_no": line_no, "receipt_id": f"r{line_no // 2}"}
            for line_no in range(10 * num_partitions)
        ]
        with patch.object(sizing, "_ROWS_PER_TASK", 10), recording_plans() as plans:
            all_jobs()[name](
                spark,
                write_data_folder(
                    tmp_path / str(num_partitions), transaction_export=export_rows
                ),
            )
        assert re.search(
            rf"hashpartitioning\(receipt_id\S+, _alone\S+, {num_partitions}\)",
            "".join(plans),
        )
