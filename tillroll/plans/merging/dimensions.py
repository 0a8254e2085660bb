"""Upsert product and user deliveries into the catalog and accounts tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import concat_matching_names
from tillroll.jobs import job
from tillroll.operators.reconcile import reconcile_items
from tillroll.operators.skew import skew_join
from tillroll.plans.merging.ledger import Delivery, create_working_copy
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.specs import LINE_NO, PRODUCTS, USERS


def upsert_catalog(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming products (one row per barcode) and return the catalog with an `outcome` per row.

    A product with a new barcode is `inserted`. Otherwise it is `merged` with all existing rows for that
    barcode, or they are `replaced` by it if any of the rows conflict. All other rows are `kept`.
    """
    barcodes = incoming.select("barcode")
    unchanged = skew_join(existing, barcodes, "barcode", "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    # Order existing rows before incoming rows so that the delivery takes precedence on conflict.
    matched = skew_join(existing, barcodes, "barcode", "left_semi").withColumn(
        LINE_NO, F.lit(0)
    )
    reconciled = reconcile_items(
        matched.unionByName(incoming.withColumn(LINE_NO, F.lit(1))), PRODUCTS
    )
    outcome = (
        F.when(F.col("copies") == 1, "inserted")
        .when(F.col("conflicted"), "replaced")
        .otherwise("merged")
    )
    return reconciled.select(*PRODUCTS.columns, outcome.alias("outcome")).unionByName(
        unchanged
    )


def upsert_accounts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert cleaned user rows and return one row per id, with its `outcome` and `changed_columns`.

    Each field takes its latest non-null incoming value, so nulls never overwrite existing data. If an
    id has several existing rows, each field's minimum is used as its old value.
    """
    fields = [name for name in USERS.columns if name != USERS.entity]
    is_existing = F.col(LINE_NO).isNull()
    old_values = [
        F.min(F.when(is_existing, F.col(name))).alias(name) for name in fields
    ]
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(LINE_NO))).alias(name)
        for name in fields
    ]
    accounts = (
        filter_not_null(existing.unionByName(incoming, allowMissingColumns=True), "id")
        .groupBy("id")
        .agg(
            F.bool_or(is_existing).alias("was_stored"),
            F.struct(*old_values).alias("old"),
            *latest_values,
        )
        .withColumns({name: F.coalesce(name, f"old.{name}") for name in fields})
        .withColumn(
            "changed_columns",
            concat_matching_names(
                {name: ~F.equal_null(name, f"old.{name}") for name in fields}
            ),
        )
    )
    outcome = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("changed_columns") != "", "updated")
        .otherwise("unchanged")
    )
    return accounts.select(*USERS.columns, outcome.alias("outcome"), "changed_columns")


@scratch_scope()
def apply_product_delivery(catalog: Table, delivery: Delivery, rejects: Table) -> None:
    """Idempotently merge a delivery into the catalog, writing rows without a barcode to `rejects`."""
    delivery.reject(delivery.unkeyed(), rejects)
    if not delivery.is_in(catalog):
        merged = upsert_catalog(
            catalog.read().select(PRODUCTS.columns), materialize(delivery.items())
        )
        catalog.replace(merged, notes=delivery.entry_for(catalog))


def apply_user_delivery(accounts: Table, delivery: Delivery, rejects: Table) -> None:
    """Idempotently merge a delivery into the accounts. Incoming and existing rows without an id go to `rejects`."""
    existing = accounts.read().select(USERS.columns)
    null_id_rows = existing.where(F.isnull("id")).select(
        [F.col(name).cast("string") for name in USERS.columns]
    )
    delivery.reject(
        delivery.unkeyed().unionByName(null_id_rows, allowMissingColumns=True), rejects
    )
    if not delivery.is_in(accounts):
        accounts.replace(
            upsert_accounts(existing, delivery.keyed()),
            notes=delivery.entry_for(accounts),
        )


@job
def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product delivery into a copy of the catalog, preferring incoming rows on conflict."""
    data = DataFolder(spark, data_dir)
    catalog, delivery, rejects = create_working_copy(data.products, data, PRODUCTS)
    apply_product_delivery(catalog, delivery, rejects)
    return catalog.read()


@job
def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user delivery into a copy of the accounts field by field, and record the changed columns."""
    data = DataFolder(spark, data_dir)
    accounts, delivery, rejects = create_working_copy(data.users, data, USERS)
    apply_user_delivery(accounts, delivery, rejects)
    return accounts.read()
