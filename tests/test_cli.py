"""End-to-end CLI tests, from three raw CSV files to reports. All data is synthetic."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import collect_tuples
from tillroll.cli import main
from tillroll.plans.loading.store import Store, load_csv_folder
from tillroll.specs import TRANSACTIONS

USER = "a" * 24
RECEIPT = "aaaaaaaa-bbbb-cccc-dddd-00000000000"

FILES = {
    "products.csv": """CAT1,CAT2,CAT3,CAT4,MAKER,BRAND,CODE
Snacks,Dips & Salsa,Salsa,,ACME,,0012
Snacks,Dips & Salsa,Salsa,NA,,ZESTY,12.0
Health & Wellness,Remedies,,,"ACME, INC.",CALM,34
""",
    "transactions.csv": f"""RECEIPT,BOUGHT,SCANNED,STORE,USER,CODE,QUANTITY,SALE
{RECEIPT}1,2024-06-01,2024-06-02 10:00:00.000 Z,MART,{USER},12,zero,4.50
{RECEIPT}1,2024-06-01,2024-06-02 10:00:00.000 Z,MART,{USER},12,2.00,\t
{RECEIPT}2,2024-06-03,2024-06-03 10:00:00.000 Z,MART,{USER},34,1.00,1.00
{RECEIPT}2,2024-06-03,2024-06-03 10:00:00.000 Z,MART,{USER},34,1.00,9.00
""",
    "users.csv": f"""ID,CREATED,BORN,STATE,LANGUAGE,GENDER
{USER},2020-01-01 00:00:00.000 Z,1985-05-05 00:00:00.000 Z,NY,en,prefer_not_to_say
""",
}


def run_to_csv(output_dir: Path, *args: str) -> list[list[str]]:
    main([*args, "--output", str(output_dir), "--format", "csv"])
    return [
        row
        for file in sorted(output_dir.glob("*.csv"))
        for row in csv.reader(file.read_text().splitlines()[1:])
    ]


def test_loads_dirty_csv_files_and_exports_complete_scorecard(spark, tmp_path):
    malformed_line = f'"{RECEIPT}4,2024-06-01,2024-06-02,MART'
    extra_lines = (
        f"{RECEIPT}3,7/4/2024,7/4/2024 09:30,MART,{USER},12,1\n{malformed_line}\n"
    )
    for name, text in FILES.items():
        (tmp_path / name).write_text(text + extra_lines * (name == "transactions.csv"))
    with pytest.raises(SystemExit, match="1 lines of transactions are malformed"):
        main(
            [
                "load",
                str(tmp_path),
                str(tmp_path / "store"),
                "--lenient",
                "--rescue-dates",
                "--strict",
            ]
        )

    store = Store(spark, str(tmp_path / "store"))
    audit = run_to_csv(
        tmp_path / "audit",
        "load",
        str(tmp_path),
        store.location,
        "--lenient",
        "--rescue-dates",
    )
    assert audit[1] == ["transactions", "6", "1", "3", "2", "2"]
    ((file_name, text),) = collect_tuples(
        store.rejects(TRANSACTIONS).read().drop("line_no")
    )
    assert file_name.endswith("/transactions.csv") and text == malformed_line

    default_store = load_csv_folder(spark, str(tmp_path), str(tmp_path / "plain"))
    for loaded_store, scan_date in (
        (store, datetime(2024, 7, 4, 9, 30)),
        (default_store, None),
    ):
        assert collect_tuples(
            loaded_store.transactions.where("final_sale IS NULL").select(
                "scan_date", "barcode"
            )
        ) == [(scan_date, 12)]

    main(["export", store.location, str(tmp_path / "exports")])
    header, row = (
        (tmp_path / "exports" / "brand_scorecard.csv").read_text().splitlines()
    )
    assert (
        header.endswith("users_in_table,distinct_users")
        and row == "1,ZESTY,Salsa,2,4.5,2.25,3.0,1.5,2,2,1"
    )


def test_jobs_are_listed_and_run_by_name(spark, small, capsys):
    main(["jobs"])
    assert "null_profile" in capsys.readouterr().out
    main(["run", "null_profile", small])
    assert "null_share" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="work-dir"):
        main(["run", "null_profile", small, "--work-dir", "anywhere"])
