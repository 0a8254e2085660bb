"""Incrementally maintain the three tables, the monthly summary and the headline reports across deliveries.

Each is stored as a table that applies a delivery independently and idempotently. Readers get a consistent
view through a *state*: a small manifest commit that pins a version of every table and is written only
after all of them have applied the delivery. If a run is interrupted, readers still see the previous state,
and the next run completes the remaining steps.

After the initial state, nothing is recomputed from the full history. The summary and reports are updated only
for the transaction lines a delivery affects, which are looked up in the history index. Account erasure publishes
a new state in the same way and counts as one batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.measures import as_double
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.date_order import date_order_votes, with_iso_times
from tillroll.operators.loose_times import normalize_timestamps
from tillroll.operators.skew import skew_join
from tillroll.plans.loading.screening import (
    get_malformed_lines,
    get_well_formed_rows,
    split_csv_lines,
)
from tillroll.plans.merging import history
from tillroll.plans.merging.dimensions import (
    apply_product_delivery,
    apply_user_delivery,
)
from tillroll.plans.merging.erasure import without_accounts, without_mentions
from tillroll.plans.merging.ledger import Delivery, fingerprint
from tillroll.plans.merging.running_reports import (
    INDEXED_COLUMNS,
    DimensionChange,
    IncrementalReports,
    compute_deltas,
    compute_retraction,
)
from tillroll.plans.reports.publishing import (
    HEADLINE_REPORTS,
    Snapshot,
    Tables,
    stacked,
)
from tillroll.scratch import materialize, scratch_folder, scratch_scope
from tillroll.session import run_concurrently
from tillroll.sources.csv_delivery import CsvDelivery
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.indexed_history import IndexedHistory
from tillroll.sources.table import CommitMetadata, Table, month_partition
from tillroll.specs import PRODUCTS, TABLES, TRANSACTIONS, USERS, TableSpec

SUMMARY = "monthly_brand_sales"
ERASED = "erased_accounts"

_MERGE_FUNCTIONS = {
    PRODUCTS: apply_product_delivery,
    TRANSACTIONS: history.apply_transaction_delivery,
    USERS: apply_user_delivery,
}
_ACCOUNT_COLUMNS = {TRANSACTIONS: "user_id", USERS: "id"}
# Erasure function for each reject table that can contain an account ID. Users are rejected only for a missing ID.
_ERASURE_FUNCTIONS = {
    f"rejects/{TRANSACTIONS.name}": partial(
        without_accounts, column=_ACCOUNT_COLUMNS[TRANSACTIONS]
    ),
    **{f"rejects/{spec.name}_lines": without_mentions for spec in _ACCOUNT_COLUMNS},
}
_MANAGED_TABLES = (
    *(spec.name for spec in TABLES),
    SUMMARY,
    *(report.name.lower() for report in HEADLINE_REPORTS),
)


@dataclass(frozen=True)
class DeliveryBatch:
    """Data delivered together: `rows` for any of the three tables, plus the malformed lines in `broken`."""

    rows: Mapping[TableSpec, DataFrame]
    broken: Mapping[TableSpec, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_files(
        cls,
        source: CsvDelivery,
        regional_dates: bool = False,
        loose_dates: bool = False,
    ) -> DeliveryBatch:
        """Build a batch from the plain CSV files of every table present in the source."""
        lines = {spec: source.read_lines(spec) for spec in TABLES if source.has(spec)}
        if not lines:
            raise FileNotFoundError(
                f"{source.location} holds no CSV files of any table"
            )
        return cls.of_csv_lines(lines, regional_dates, loose_dates)

    @classmethod
    def of_csv_lines(
        cls,
        lines: Mapping[TableSpec, DataFrame],
        regional_dates: bool = False,
        loose_dates: bool = False,
    ) -> DeliveryBatch:
        """Build a batch from each table's raw CSV lines. The date options are the same as for `Store`."""
        infer_date_order = regional_dates or loose_dates

        def parse_lines(df: DataFrame, spec: TableSpec) -> DataFrame:
            rows = split_csv_lines(df, spec)
            return materialize(
                normalize_timestamps(rows, spec.time_columns) if loose_dates else rows
            )

        def normalize_dates(df: DataFrame, columns: list[str]) -> DataFrame:
            return (
                with_iso_times(df, columns, date_order_votes(df, columns))
                if infer_date_order and columns
                else df
            )

        parsed = {spec: parse_lines(df, spec) for spec, df in lines.items()}
        rows = {
            spec: get_well_formed_rows(normalize_dates(df, spec.time_columns), spec)
            for spec, df in parsed.items()
        }
        return cls(rows, {spec: get_malformed_lines(df) for spec, df in parsed.items()})

    @cached_property
    def id(self) -> str:
        """A fingerprint of the batch's content, including malformed lines, used to detect redelivery."""
        parts = {spec.name: self.rows[spec] for spec in TABLES if spec in self.rows}
        parts |= {
            f"{spec.name}_lines": self.broken[spec]
            for spec in TABLES
            if spec in self.broken
        }
        return " ".join(f"{name}:{fingerprint(df)}" for name, df in parts.items())

    @property
    def deliveries(self) -> dict[TableSpec, Delivery]:
        """One `Delivery` per table in the batch."""
        return {spec: Delivery(df, spec, self.id) for spec, df in self.rows.items()}


@dataclass(frozen=True)
class Warehouse:
    """The tables, summary and reports stored under `location`. Supports only one writer at a time."""

    spark: SparkSession
    location: str

    @property
    def applied(self) -> list[str]:
        """The IDs of the batches visible to readers, oldest first."""
        return self.table("states").notes().get("applied", [])

    def exists(self) -> bool:
        """Return whether the initial state has been published."""
        return self.table("states").exists()

    def table(self, name: str) -> Table:
        """Return a warehouse table by name. Unlike `read`, this may expose a partially applied batch."""
        return Table(self.spark, f"{self.location}/{name}")

    def read(self, delivery_no: int | None = None) -> dict[str, DataFrame]:
        """Return all tables and reports by name, as of batch `delivery_no` (the latest state by default)."""
        versions = self._state(delivery_no)["versions"]
        return {
            name: self.table(name).read(version=version)
            for name, version in versions.items()
        }

    def reports(self, delivery_no: int | None = None) -> DataFrame:
        """Return all rows and columns of the three headline reports for one state."""
        tables = self.read(delivery_no)
        return stacked(
            (report, tables[report.name.lower()]) for report in HEADLINE_REPORTS
        )

    def superseded_folders(self, oldest_delivery_no: int | None = None) -> list[str]:
        """List folders not needed by the given state or later ones. Delete them only while no writer is active.

        By default, only the latest state and any commits of a partially applied batch are retained.
        """
        state = self._state(oldest_delivery_no)
        totals = self._totals(state)
        aggregates = [
            self._history(state).index,
            totals.figures,
            totals.products,
            totals.buyers,
        ]
        retained = [
            (self.table(name), version) for name, version in state["versions"].items()
        ]
        retained += [(aggregate.table, aggregate.version) for aggregate in aggregates]
        retained += [
            (rejects, rejects.version)
            for rejects in map(self.table, _ERASURE_FUNCTIONS)
            if rejects.exists()
        ]
        return [
            folder
            for table, version in retained
            for folder in table.superseded_folders(version)
        ]

    @scratch_scope()
    def create(self, source: Tables) -> None:
        """Initialize the warehouse with a copy of the typed tables. Does nothing if it already exists."""
        if self.exists():
            return
        summary = history.monthly_brand_sales(source.transactions, source.products)
        steps = [
            lambda: self._save_reports(
                IncrementalReports.create(f"{self.location}/totals", source)
            ),
            partial(self.table(PRODUCTS.name).replace, source.products),
            partial(self.table(USERS.name).replace, source.users),
            partial(
                IndexedHistory.create,
                self.table(TRANSACTIONS.name),
                source.transactions,
                INDEXED_COLUMNS,
            ),
            partial(
                self.table(SUMMARY).replace, summary, month_partition("purchase_month")
            ),
        ]
        totals, *_ = run_concurrently(self.spark, steps)
        self._publish([], totals)

    @scratch_scope()
    def apply(self, batch: DeliveryBatch) -> bool:
        """Apply or resume a batch. Returns False without writing anything if it has already been applied."""
        if batch.id in self.applied:
            return False
        self.merge_tables(batch)
        state = self._state()
        self._advance(batch.id, state, self._corrections(batch, state))
        return True

    @scratch_scope()
    def erase(self, accounts: DataFrame) -> bool:
        """Delete each `user_id` in `accounts` and its transactions, and exclude it from all later deliveries.

        Only the months in which these accounts have scans are read and rewritten, and only their lines are
        retracted from the reports. Rejected rows and malformed lines that mention them are also deleted.
        If interrupted, retry with the same accounts. Returns False if there are no accounts or this exact erasure
        was already applied. Earlier states and rejects remain until their `superseded_folders` are deleted.
        """
        accounts = materialize(
            accounts.select(F.col("user_id").cast("string")).dropna().distinct()
        )
        erasure = Delivery(accounts, USERS, f"erasure:{fingerprint(accounts)}")
        if erasure.id in self.applied or accounts.isEmpty():
            return False
        self._begin(erasure.id)
        state = self._state()
        before = {
            spec: self.table(spec.name).read(version=state["versions"][spec.name])
            for spec in (USERS, PRODUCTS)
        }
        stored = self._history(state)
        users = self.table(USERS.name)
        to_delete = materialize(stored.lines_with(accounts))
        erasure.reject(accounts, self.table(ERASED))
        if not erasure.is_in(stored.table):
            stored.exchange(
                to_delete,
                to_delete.where(F.lit(False)),
                erasure.entry_for(stored.table),
                by="user_id",
            )
        if not erasure.is_in(users):
            remaining_users = skew_join(
                before[USERS], accounts.toDF("id"), "id", "left_anti"
            )
            users.replace(remaining_users, notes=erasure.entry_for(users))
        for name, erase_fn in _ERASURE_FUNCTIONS.items():
            rejects = self.table(name)
            if rejects.exists() and not erasure.is_in(rejects):
                rejects.replace(
                    erase_fn(rejects.read(), accounts), notes=erasure.entry_for(rejects)
                )
        self._advance(
            erasure.id,
            state,
            [compute_retraction(to_delete, before[USERS], before[PRODUCTS])],
        )
        return True

    def merge_tables(self, batch: DeliveryBatch) -> None:
        """Run the merge phase of `apply` without publishing. Other batches are refused until this one is published."""
        self._begin(batch.id)
        steps = []
        for spec, delivery in batch.deliveries.items():
            rejects = self.table(f"rejects/{spec.name}")
            steps.append(
                partial(
                    _MERGE_FUNCTIONS[spec],
                    self.table(spec.name),
                    self._without_erased(delivery),
                    rejects,
                )
            )
        for spec, lines in batch.broken.items():
            if spec in _ACCOUNT_COLUMNS and self.table(ERASED).exists():
                lines = without_mentions(lines, self.table(ERASED).read())
            rejected_lines = self.table(f"rejects/{spec.name}_lines")
            steps.append(
                partial(Delivery(lines, spec, batch.id).reject, lines, rejected_lines)
            )
        run_concurrently(self.spark, steps)

    def _begin(self, batch_id: str) -> None:
        if not self.exists():
            raise FileNotFoundError(f"No warehouse has been created at {self.location}")
        started_id = self.table("begun").notes().get("id")
        if started_id not in (None, batch_id, *self.applied):
            raise RuntimeError(
                f"The consignment {started_id} is half applied. Offer it again before any other."
            )
        self._note("begun", {"id": batch_id})

    def _without_erased(self, delivery: Delivery) -> Delivery:
        erased = self.table(ERASED)
        column = _ACCOUNT_COLUMNS.get(delivery.spec)
        if column is None or not erased.exists():
            return delivery
        return replace(
            delivery,
            rows=materialize(without_accounts(delivery.rows, erased.read(), column)),
        )

    def _advance(
        self, batch_id: str, state: CommitMetadata, deltas: list[Snapshot]
    ) -> None:
        """Apply deltas to a state's reports and summary, then publish them with the current table versions."""
        steps = [
            lambda: self._save_reports(self._totals(state).corrected(deltas)),
            partial(self._refresh_summary, batch_id, deltas),
        ]
        totals, _ = run_concurrently(self.spark, steps)
        self._publish([*self.applied, batch_id], totals)

    def _corrections(
        self, batch: DeliveryBatch, state: CommitMetadata
    ) -> list[Snapshot]:
        """Compute the deltas between a published state and the tables after the batch has been merged."""

        def get_dimension_change(spec: TableSpec) -> DimensionChange:
            table = self.table(spec.name)
            before = table.read(version=state["versions"][spec.name])
            return DimensionChange(before, table.read() if spec in batch.rows else None)

        stored, delivered = self._history(state), None
        if TRANSACTIONS in batch.rows:
            written = IndexedHistory.open(stored.table).written_since(stored)
            delivered = written.where(F.col("delivery_id") == batch.id)
        return compute_deltas(
            stored,
            delivered,
            get_dimension_change(USERS),
            get_dimension_change(PRODUCTS),
        )

    def _refresh_summary(self, batch_id: str, deltas: list[Snapshot]) -> None:
        summary = self.table(SUMMARY)
        if summary.notes().get("consignment") != batch_id:
            sales = union_all(
                history.monthly_brand_sales(delta.transactions, delta.products)
                for delta in deltas
            )
            history.add_to_summary(summary, sales, {"consignment": batch_id})

    def _save_reports(self, totals: IncrementalReports) -> IncrementalReports:
        steps = [
            partial(self.table(report.name.lower()).replace, df)
            for report, df in totals.results().items()
        ]
        run_concurrently(self.spark, steps)
        return totals

    def _state(self, delivery_no: int | None = None) -> CommitMetadata:
        return self.table("states").notes(
            None if delivery_no is None else delivery_no + 1
        )

    def _history(self, state: CommitMetadata) -> IndexedHistory:
        return IndexedHistory(
            self.table(TRANSACTIONS.name), state["versions"][TRANSACTIONS.name]
        )

    def _totals(self, state: CommitMetadata) -> IncrementalReports:
        return IncrementalReports.open(
            self.spark, f"{self.location}/totals", state["totals"]
        )

    def _publish(self, applied_ids: list[str], totals: IncrementalReports) -> None:
        versions = {name: self.table(name).version for name in _MANAGED_TABLES}
        self._note(
            "states",
            {"applied": applied_ids, "versions": versions, "totals": totals.versions},
        )

    def _note(self, name: str, metadata: CommitMetadata) -> None:
        self.table(name).commit([], StructType(), metadata)


def sales_as_of(warehouse: Warehouse, delivery_no: int) -> DataFrame:
    """Return the sales for every report and summary row as of batch `delivery_no`."""
    summary = warehouse.read(delivery_no)[SUMMARY].select(
        F.lit(SUMMARY).alias("report"),
        "purchase_month",
        F.col("brand").alias("label"),
        as_double("total_sales"),
    )
    return (
        warehouse.reports(delivery_no)
        .unionByName(summary, allowMissingColumns=True)
        .select(
            F.lit(delivery_no).alias("delivery_no"),
            "report",
            "purchase_month",
            "label",
            "place",
            "total_sales",
        )
    )


@job
def apply_deliveries_in_order(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the exports and then the CSV files to a copy of the store, and return each state's reports and summary.

    The first batch is partially applied and then resumed. It is replayed at the end to verify idempotency.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, work_dir or scratch_folder(spark))
    exports = DeliveryBatch({spec: data.delivery(spec) for spec in TABLES})
    warehouse.create(data)
    if not warehouse.applied:
        warehouse.merge_tables(exports)
    warehouse.apply(exports)
    warehouse.apply(DeliveryBatch.of_csv_lines({TRANSACTIONS: data.csv_lines}))
    if warehouse.apply(exports):
        raise RuntimeError("A consignment was applied twice")
    return union_all(
        sales_as_of(warehouse, delivery_no)
        for delivery_no in range(len(warehouse.applied) + 1)
    )


@job
def refresh_headline_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the headline reports for the lines the exports affect, and return the full reports."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, work_dir or scratch_folder(spark))
    warehouse.create(data)
    warehouse.apply(DeliveryBatch({spec: data.delivery(spec) for spec in TABLES}))
    return warehouse.reports()
