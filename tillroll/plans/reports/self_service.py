"""Self-service analytics: ad hoc SQL over named tables, and a denormalized table that needs no joins."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import age_at, elapsed_days
from tillroll.functions.labels import label_generation
from tillroll.jobs import job
from tillroll.operators.skew import skew_join
from tillroll.plans.reports.generations import HEALTH_AND_WELLNESS
from tillroll.scratch import scratch_folder
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table, month_partition
from tillroll.specs import TABLES, TRANSACTIONS

CATEGORY_SALES_BY_STATE = """
SELECT u.state,
       count(*) AS line_count,
       count(DISTINCT t.receipt_id) AS receipts,
       count(DISTINCT t.user_id) AS buyers,
       CAST(sum(t.final_sale) AS DOUBLE) AS total_sales
FROM stored_transactions t
JOIN stored_products p ON p.barcode = t.barcode
LEFT JOIN stored_users u ON u.id = t.user_id
WHERE t.final_quantity > 0 AND p.category_1 = :category
GROUP BY u.state
"""


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    text: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `tables` as temporary views named by their keys and run the SQL statement in `text`.

    `:name` marks a named parameter. Values are bound after parsing, so they cannot inject SQL.
    Skewed joins are left to adaptive query execution (AQE), which splits skewed partitions at runtime.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(parameters or {}))


def enrich(transactions: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich line items with product attributes and the user's state, generation, and tenure and age at scan time.

    Unmatched line items are kept with nulls. A line item appears once per combination of matching user and product rows.
    """
    match_flag = F.lit(True)
    users = users.select(
        F.col("id").alias("user_id"),
        "created_date",
        "birth_date",
        "state",
        match_flag.alias("user_known"),
    )
    products = products.select(
        "barcode",
        "category_1",
        "category_2",
        "brand",
        match_flag.alias("product_known"),
    )
    with_users = skew_join(transactions, users, "user_id", "left")
    return skew_join(
        with_users, products, "barcode", "left", probe=transactions
    ).select(
        *TRANSACTIONS.columns,
        *[
            F.col(flag).isNotNull().alias(flag)
            for flag in ("user_known", "product_known")
        ],
        "state",
        "category_1",
        "category_2",
        "brand",
        elapsed_days("created_date", "scan_date").alias("tenure_days"),
        age_at("birth_date", "scan_date").alias("age_at_scan"),
        label_generation("birth_date").alias("generation"),
    )


@job
def sql_text_report(
    spark: SparkSession,
    data_dir: str,
    text: str = CATEGORY_SALES_BY_STATE,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Answer a statement over the stored tables; by default, Health & Wellness sales by the shoppers' state."""
    data = DataFolder(spark, data_dir)
    tables = {f"stored_{spec.name}": data.stored(spec) for spec in TABLES}
    return run_sql(
        spark,
        tables,
        text,
        {"category": HEALTH_AND_WELLNESS} if parameters is None else parameters,
    )


@job
def enriched_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create or overwrite the denormalized transactions table, partitioned by scan month, and return it."""
    data = DataFolder(spark, data_dir)
    table = Table(spark, f"{work_dir or scratch_folder(spark)}/enriched_transactions")
    table.replace(
        enrich(data.transactions, data.users, data.products),
        month_partition("scan_date"),
    )
    return table.read()
