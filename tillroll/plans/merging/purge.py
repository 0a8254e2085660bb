"""Delete underage accounts and all their transactions from a store or a warehouse.

The evidence of underage use is in the lines being deleted, so purge decisions are persisted first and both
tables are rewritten from them. An interrupted purge resumes from the same decisions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import birthday
from tillroll.functions.measures import as_double, or_zero
from tillroll.jobs import job
from tillroll.operators.skew import skew_join
from tillroll.plans.loading.store import Store
from tillroll.plans.merging.warehouse import Warehouse
from tillroll.scratch import materialize, scratch_folder, scratch_scope
from tillroll.session import run_concurrently
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.specs import TRANSACTIONS, USERS, TableSpec

MINIMUM_AGE = 13

# Delete transactions first, so that readers never see orphaned lines from a purged account.
_ACCOUNT_COLUMNS = {TRANSACTIONS: "user_id", USERS: "id"}
_KEPT_COUNTS = {TRANSACTIONS: "lines_kept", USERS: "user_rows_kept"}


def compute_purge_decisions(
    users: DataFrame, transactions: DataFrame, min_age: int = MINIMUM_AGE
) -> DataFrame:
    """Return the `purged` flag, kept and removed row counts, and removed sales for each user id in either table.

    Each account uses its earliest sign-up and birth dates. It is purged if it was created, or scanned a receipt,
    before the user turned `min_age`. Accounts missing those dates and unknown ids are retained. All null ids are
    grouped into one row. Using a single aggregation avoids join fan-out on duplicate ids and skew on hot keys.
    """
    signups = users.select(
        F.col("id").alias("user_id"), "birth_date", F.col("created_date").alias("seen")
    )
    scans = transactions.select(
        "user_id",
        F.col("scan_date").alias("seen"),
        "final_sale",
        F.lit(True).alias("line"),
    )
    user_stats = (
        signups.unionByName(scans, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            (F.min("seen") < birthday(F.min("birth_date"), min_age)).alias("too_young"),
            F.count_if(F.isnull("line")).alias("user_rows"),
            F.count("line").alias("lines"),
            F.sum("final_sale").alias("sales"),
        )
    )
    is_purged = F.isnotnull("user_id") & F.col("too_young").eqNullSafe(True)

    def zero_unless(condition: Column, name: str) -> Column:
        return or_zero(F.when(condition, F.col(name)))

    conditions = {"kept": ~is_purged, "removed": is_purged}
    counts = [
        zero_unless(conditions[outcome], name).alias(f"{name}_{outcome}")
        for name in ("user_rows", "lines")
        for outcome in conditions
    ]
    sales_removed = as_double(zero_unless(is_purged, "sales")).alias("sales_removed")
    return user_stats.select(
        "user_id", is_purged.alias("purged"), *counts, sales_removed
    )


class Purge:
    """Idempotent steps for purging the store at `location`.

    The `purges` table holds the decisions, with one version per purge. As with any rewrite, the old user and
    transaction files stay on disk until a retention policy clears their `superseded_folders`.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._store = Store(spark, location)
        self.audit = Table(spark, f"{location}/purges")

    @scratch_scope()
    def judge(self, min_age: int) -> None:
        """Finish any pending purge and save new decisions. An existing audit is kept if there is nothing to delete."""
        if any(
            segment.partition for segment in self._store.table(TRANSACTIONS).segments()
        ):
            raise ValueError(
                f"{self._store.location} is divided by month, and is no plain store"
            )
        self.finish()
        decisions = materialize(
            compute_purge_decisions(
                self._store.users, self._store.transactions, min_age
            )
        )
        if not self.audit.exists() or not decisions.where("purged").isEmpty():
            source_versions = {
                spec.name: self._store.table(spec).version for spec in _ACCOUNT_COLUMNS
            }
            self.audit.replace(
                decisions, notes={"min_age": min_age, "judged": source_versions}
            )

    @scratch_scope()
    def delete_from(self, spec: TableSpec) -> None:
        """Rewrite a table without the purged accounts, if its version is unchanged since the decisions were saved.

        The staged rows are committed only if their count matches the audit's kept count.
        """
        table = self._store.table(spec)
        join_key = _ACCOUNT_COLUMNS[spec]
        if self.audit.notes().get("judged", {}).get(spec.name) != table.version:
            return
        decisions, df = self.audit.read(), table.read()
        purged_ids = materialize(
            decisions.where("purged").select(F.col("user_id").alias(join_key))
        )
        segments = table.stage(
            skew_join(df, purged_ids, join_key, "left_anti").select(df.columns)
        )
        (expected_count,) = decisions.agg(or_zero(F.sum(_KEPT_COUNTS[spec]))).first()
        if (
            staged_count := table.read_segments(segments, df.schema).count()
        ) != expected_count:
            raise RuntimeError(
                f"The purge would leave {staged_count} rows of {spec.name} instead of {expected_count}"
            )
        table.commit(segments, df.schema, table.notes())

    def finish(self) -> None:
        """Apply the saved purge decisions to both tables."""
        for spec in _ACCOUNT_COLUMNS:
            self.delete_from(spec)


def purge_store(
    spark: SparkSession, location: str, min_age: int = MINIMUM_AGE
) -> DataFrame:
    """Purge the store at `location`, or resume an interrupted purge, and return the audit records."""
    purge = Purge(spark, location)
    purge.judge(min_age)
    purge.finish()
    return purge.audit.read()


@scratch_scope()
def purge_warehouse(warehouse: Warehouse, min_age: int = MINIMUM_AGE) -> DataFrame:
    """Purge a warehouse, update its summary and reports, and return the audit records.

    Decisions come from the published state, which an interruption leaves unchanged, so a rerun completes the purge.
    """
    state = warehouse.read()
    audit = warehouse.table("purges")
    decisions = materialize(
        compute_purge_decisions(state[USERS.name], state[TRANSACTIONS.name], min_age)
    )
    if not audit.exists() or not decisions.where("purged").isEmpty():
        audit.replace(
            decisions, notes={"min_age": min_age, "delivery_no": len(warehouse.applied)}
        )
        warehouse.erase(decisions.where("purged"))
    return audit.read()


@job
def purge_underage_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete accounts created or used under the age of 13 from a copy of the store, and return the audit records.

    Simulates an interruption after the first table, resumes, and then verifies that another purge writes nothing.
    """
    data = DataFolder(spark, data_dir)
    store = Store(spark, work_dir or scratch_folder(spark))
    missing_specs = store.missing(list(_ACCOUNT_COLUMNS))
    run_concurrently(
        spark,
        [
            partial(store.table(spec).replace, data.stored(spec))
            for spec in missing_specs
        ],
    )
    interrupted_purge = Purge(spark, store.location)
    interrupted_purge.judge(MINIMUM_AGE)
    interrupted_purge.delete_from(TRANSACTIONS)

    audit = purge_store(spark, store.location)
    versions = [store.table(spec).version for spec in _ACCOUNT_COLUMNS]
    purge_store(spark, store.location)
    if versions != [store.table(spec).version for spec in _ACCOUNT_COLUMNS]:
        raise RuntimeError("A purged store was changed by purging it again")
    return audit


@job
def purged_headline_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the stored tables, purge underage accounts, and return the full updated reports."""
    warehouse = Warehouse(spark, work_dir or scratch_folder(spark))
    warehouse.create(DataFolder(spark, data_dir))
    purge_warehouse(warehouse)
    return warehouse.reports()
