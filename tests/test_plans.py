"""Tests for physical plans: scans, shuffles and operators that must not appear."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import plan_of, settings
from tillroll.jobs import all_jobs
from tillroll.operators.cleaning import clean
from tillroll.operators.ranking import top_k
from tillroll.operators.reconcile import (
    mark_duplicates,
    reconcile_entities,
    reconcile_items,
    trace_reconciliation,
)
from tillroll.plans.markets.categories import sales_tree
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import TRANSACTIONS


@pytest.fixture
def data(spark, awkward):
    return DataFolder(spark, awkward)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def test_cleaning_avoids_shuffle_and_prunes_columns(data):
    plan = plan_of(clean(data.export(TRANSACTIONS), TRANSACTIONS).select("barcode"))
    assert "Exchange" not in plan and "ReadSchema: struct<barcode:string>" in plan


@pytest.mark.parametrize(
    "operator",
    [mark_duplicates, reconcile_items, reconcile_entities, trace_reconciliation],
)
def test_reconciliation_scans_once_and_shuffles_once(data, operator):
    plan = plan_of(operator(data.cleaned(TRANSACTIONS), TRANSACTIONS))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_sales_tree_aggregates_before_exploding_category_levels(
    without_broadcast, data, written
):
    sales_tree(data.transactions, data.products)
    leaf_plan, rollup_plan = map(plan_of, written)
    assert "stored_transactions" in leaf_plan and not re.search(
        "Expand|Generate", leaf_plan
    )
    assert "stored_transactions" not in rollup_plan and "Expand" not in rollup_plan
    assert set(re.findall(r"Generate.*\n\W*(\w+)", rollup_plan)) == {"HashAggregate"}


def test_top_k_applies_limit_before_shuffle(data):
    order = [F.desc("final_sale")]
    assert "TakeOrderedAndProject" in plan_of(top_k(data.transactions, order, 5))
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(top_k(data.transactions, order, 5, ["user_id"])),
    )


def test_aqe_splits_skewed_join_partitions_in_sql_report(
    spark, without_broadcast, tmp_path
):
    ids_df = spark.range(0, 200_000, 1, 16)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    ids_df.select(
        F.md5(F.col("id").cast("string")).alias("receipt_id"),
        skewed_key.cast("string").alias("user_id"),
        skewed_key.alias("barcode"),
        F.lit(1).cast("decimal(18,4)").alias("final_quantity"),
    ).write.parquet(f"{tmp_path}/stored_transactions.parquet")
    keys_df = spark.range(1000)
    keys_df.selectExpr("string(id) AS id").write.parquet(
        f"{tmp_path}/stored_users.parquet"
    )
    keys_df.selectExpr("id AS barcode", "'c' AS category_1").write.parquet(
        f"{tmp_path}/stored_products.parquet"
    )

    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_conf):
        result = all_jobs()["sql_text_report"](
            spark, str(tmp_path), parameters={"category": "c"}
        )
        result.collect()
    assert plan_of(result).count("skew=true") == 2


@pytest.mark.parametrize(
    "name",
    [
        "brand_gap_worklist",
        "category_sales_rollup",
        "frequent_brand_sets",
        "impute_missing_sale",
        "orphan_id_repair",
        "power_users",
        "rescanned_receipts",
        "unit_price_outliers",
        "value_frequency",
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    spark, without_broadcast, awkward, written, name
):
    written.append(all_jobs()[name](spark, awkward))
    for plan in map(plan_of, written):
        assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
        broadcast_sources = re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)
        assert set(broadcast_sources) <= {"LocalTableScan"}
