"""Ingestion of CSV deliveries into a store of three typed, deduplicated tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import record
from tillroll.jobs import job
from tillroll.operators.cleaning import check, column_checks
from tillroll.operators.date_order import with_iso_times
from tillroll.operators.loose_times import normalize_timestamps
from tillroll.operators.reconcile import reconcile_entities, reconcile_items
from tillroll.plans.loading.regional import infer_date_orders
from tillroll.plans.loading.screening import (
    InvalidDelivery,
    get_malformed_lines,
    get_well_formed_rows,
    split_csv_lines,
)
from tillroll.scratch import materialize, scratch_folder, scratch_scope
from tillroll.session import run_concurrently
from tillroll.sources.csv_delivery import CsvDelivery
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.specs import LINE_NO, PRODUCTS, TABLES, TRANSACTIONS, USERS, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """The loaded tables under `location`, each with audit metrics from the load that wrote it.

    Attributes:
        strict: Whether an invalid value fails the load instead of only being reported.
        keep_items: Whether a load keeps one row per receipt item. By default receipt ids are assumed
            to be unique, and a duplicated receipt keeps only one of its items.
        rescue_dates: Whether timestamps such as `7/4/2024` are parsed instead of becoming null.
        lenient: Whether CSV files are parsed line by line, padding short rows and rejecting malformed
            lines. These files have no line numbers, and multiline values require reading `by_records`.
        regional_dates: Like `lenient`, but also parses timestamps such as `4 July 2024` and `25/7/2024 09:30:15`.
            The day/month order is inferred by vote for each file and column.
        loose_dates: Like `regional_dates`, but also parses timestamps such as `25.7.24` and `July 4th, 2024 9:30 PM`.
    """

    spark: SparkSession
    location: str
    strict: bool = False
    keep_items: bool = False
    rescue_dates: bool = False
    lenient: bool = False
    regional_dates: bool = False
    loose_dates: bool = False

    @property
    def transactions(self) -> DataFrame:
        """The loaded transactions."""
        return self.table(TRANSACTIONS).read()

    @property
    def users(self) -> DataFrame:
        """The loaded users."""
        return self.table(USERS).read()

    @property
    def products(self) -> DataFrame:
        """The loaded products."""
        return self.table(PRODUCTS).read()

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been loaded."""
        return Table(self.spark, f"{self.location}/{spec.name}")

    def rejects(self, spec: TableSpec) -> Table:
        """Return the table of malformed lines and their file names from the last lenient load of `spec`."""
        return Table(self.spark, f"{self.location}/rejects/{spec.name}")

    def date_orders(self, spec: TableSpec) -> Table:
        """Return the table of date order votes per file and column from the last load of `spec` with regional dates."""
        return Table(self.spark, f"{self.location}/date_orders/{spec.name}")

    def missing(self, specs: Sequence[TableSpec] = TABLES) -> list[TableSpec]:
        """Return the specs of tables that have never been committed."""
        return [spec for spec in specs if not self.table(spec).exists()]

    @scratch_scope()
    def load(
        self,
        delivery: DataFrame,
        spec: TableSpec,
        malformed_lines: DataFrame | None = None,
    ) -> None:
        """Clean, validate and deduplicate a delivery, and overwrite the table with the result.

        Raw text is parsed only once. Counts are observed by the write tasks, so they need no extra pass
        and stay exact across task retries. They are logged and committed with the table.
        If given, `malformed_lines` overwrites the rejects table.
        """
        validation_metrics = Observation()
        write_metrics = Observation()
        checked = check(delivery, spec.rescuing_dates if self.rescue_dates else spec)
        checked = checked.observe(
            validation_metrics, column_checks(spec).alias("checks")
        )
        cleaned = materialize(checked.select(LINE_NO, *spec.columns))
        checks = validation_metrics.get["checks"]
        _report_failures(checks, self.strict)
        reject_counts = (
            {}
            if malformed_lines is None
            else {"rows_rejected": self._reject(malformed_lines, spec)}
        )

        reconciled = self._reconcile(cleaned, spec).observe(
            write_metrics,
            F.count("*").alias("kept"),
            F.count_if("reconciled").alias("reconciled"),
        )
        rows = reconciled.select(spec.columns)
        table = self.table(spec)
        segments = table.stage(rows)
        audit = {
            "rows_read": checks[0].row_count + sum(reject_counts.values()),
            **reject_counts,
            "rows_kept": write_metrics.get["kept"],
            "rows_removed": checks[0].row_count - write_metrics.get["kept"],
            "entities_reconciled": write_metrics.get["reconciled"],
        }
        table.commit(
            segments,
            rows.schema,
            {"audit": audit, "checks": [result.asDict() for result in checks]},
        )
        log.info("Loaded %s: %s", spec.name, audit)

    @scratch_scope()
    def load_files(self, source: CsvDelivery, spec: TableSpec) -> None:
        """Overwrite the table with the contents of its CSV files. A strict load also fails on malformed lines."""
        infer_order = self.regional_dates or self.loose_dates
        if not (self.lenient or infer_order):
            self.load(source.read(spec), spec)
            return
        parsed = split_csv_lines(source.read_lines(spec), spec)
        rows = parsed = materialize(
            normalize_timestamps(parsed, spec.time_columns)
            if self.loose_dates
            else parsed
        )
        if infer_order and spec.time_columns:
            rows = with_iso_times(
                parsed,
                spec.time_columns,
                infer_date_orders(parsed, spec, self.date_orders(spec)),
            )
        self.load(get_well_formed_rows(rows, spec), spec, get_malformed_lines(parsed))

    def load_missing(
        self, source: CsvDelivery, specs: Sequence[TableSpec] = TABLES
    ) -> list[str]:
        """Load the missing tables concurrently, and return their names."""
        missing_specs = self.missing(specs)
        run_concurrently(
            self.spark,
            [partial(self.load_files, source, spec) for spec in missing_specs],
        )
        return [spec.name for spec in missing_specs]

    def audit(self, specs: Sequence[TableSpec] = TABLES) -> DataFrame:
        """Return each table's load metrics: rows read, kept and removed, and entities reconciled."""
        audits = {spec.name: self.table(spec).notes()["audit"] for spec in specs}
        zeros = dict.fromkeys(max(audits.values(), key=len), 0)
        df = self.spark.tvf.inline(
            F.array(
                *[
                    record(table_name=name, **zeros | audit)
                    for name, audit in audits.items()
                ]
            )
        )
        return df.select(
            "table_name", *[F.col(name).cast("bigint") for name in df.columns[1:]]
        )

    def _reject(self, malformed_lines: DataFrame, spec: TableSpec) -> int:
        count = malformed_lines.count()
        if count and self.strict:
            raise InvalidDelivery(f"{count} lines of {spec.name} are malformed")
        self.rejects(spec).replace(malformed_lines)
        return count

    def _reconcile(self, cleaned: DataFrame, spec: TableSpec) -> DataFrame:
        if self.keep_items and spec.item_columns:
            return reconcile_items(cleaned, spec).withColumn(
                "reconciled", F.col("copies") > 1
            )
        return reconcile_entities(cleaned, spec)


def _report_failures(checks: Sequence[Row], strict: bool) -> None:
    failures = "; ".join(
        f"{result.failed_count} in {result.column_name} from line {result.first_failed_line_no}"
        for result in checks
        if not result.passed
    )
    if failures and strict:
        raise InvalidDelivery(f"Invalid cells in {checks[0].table_name}: {failures}")
    if failures:
        log.warning("Invalid cells in %s: %s", checks[0].table_name, failures)


def ensure_store(spark: SparkSession, source: str, location: str) -> Store:
    """Return the store at `location`, loading any missing tables from the line-numbered CSV files at `source`.

    This is idempotent: it creates a new store, resumes an interrupted load, or leaves a complete store unchanged.
    """
    store = Store(spark, location)
    store.load_missing(CsvDelivery(spark, source))
    return store


def load_csv_folder(
    spark: SparkSession,
    source: str,
    location: str,
    spec: TableSpec = TRANSACTIONS,
    rescue_dates: bool = False,
) -> Store:
    """Overwrite one table of the store at `location` from the raw CSV files at `source`, using lenient parsing."""
    store = Store(spark, location, rescue_dates=rescue_dates, lenient=True)
    store.load_files(CsvDelivery(spark, source), spec)
    return store


def export_csv_delivery(
    data: DataFolder, specs: Sequence[TableSpec] = TABLES
) -> CsvDelivery:
    """Write a data folder's raw tables as CSV files in the source system's delivery format."""
    source = CsvDelivery(data.spark, scratch_folder(data.spark))
    run_concurrently(
        data.spark, [partial(source.write, data.delivery(spec), spec) for spec in specs]
    )
    return source


def _ingest(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    source = export_csv_delivery(DataFolder(spark, data_dir), [spec])
    store = Store(spark, scratch_folder(spark))
    store.load(source.read(spec), spec)
    return store.table(spec).read()


@job
def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction delivery, keeping one row for each duplicated receipt."""
    return _ingest(spark, data_dir, TRANSACTIONS)


@job
def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user delivery, normalizing gender values and deduplicating accounts."""
    return _ingest(spark, data_dir, USERS)


@job
def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product delivery, deduplicating by barcode and keeping all products with a null barcode."""
    return _ingest(spark, data_dir, PRODUCTS)


@job
def ingest_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transaction files: pad short rows, reject malformed lines, recover dates and deduplicate."""
    source = CsvDelivery(spark, scratch_folder(spark))
    source.write_lines(DataFolder(spark, data_dir).csv_lines, TRANSACTIONS)
    return load_csv_folder(
        spark, source.location, scratch_folder(spark), rescue_dates=True
    ).transactions


@job
def build_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store with a simulated interruption and two restarts, and return the deduplication audit.

    The first run stops after one table, the second loads the remaining tables, and the third must be
    a no-op. Use `ensure_store` to build a store in a single run.
    """
    source = export_csv_delivery(DataFolder(spark, data_dir))
    location = scratch_folder(spark)
    Store(spark, location).load_missing(source, TABLES[:1])
    store = ensure_store(spark, source.location, location)
    reloaded_tables = Store(spark, location).load_missing(source)
    if reloaded_tables:
        raise RuntimeError(f"A complete store was taken to lack {reloaded_tables}")
    return store.audit()
