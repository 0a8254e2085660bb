"""Pre-load checks for a delivery: CSV parsing, validation, quarantine and timestamp recovery."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cells import null_if_missing
from tillroll.functions.csv_lines import is_well_formed, split_fields, unquote
from tillroll.functions.measures import record
from tillroll.functions.time_formats import TIME_FORMATS, detect_time_format
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.cleaning import (
    raw_columns,
    failed_columns,
    inspect_cells,
    validate,
    filter_without_pushdown,
)
from tillroll.scratch import scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources.csv_delivery import drop_headers_and_blank_lines
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.specs import (
    LINE_NO,
    PRODUCTS,
    TABLES,
    TIME,
    TRANSACTIONS,
    USERS,
    TableSpec,
)


class InvalidDelivery(ValueError):
    """Raised when a strict load finds unparseable or invalid values. Nothing is committed."""


def split_csv_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Split CSV lines and map their fields to the spec's columns by position, padding short rows with nulls.

    `lines` must have `line_no`, `file_name` and `line_text`, which are preserved. Headers and blank lines
    are dropped. A line with invalid quoting or too many fields is flagged `malformed` and its values are null.
    Missing-value tokens become null, but values are not trimmed or cast.
    """
    tokenized = (
        drop_headers_and_blank_lines(lines)
        .withColumn("malformed", ~is_well_formed("line_text", len(spec.columns)))
        .withColumn("fields", F.when(~F.col("malformed"), split_fields("line_text")))
    )
    parsed = tokenized.withColumns(
        {
            name: unquote(F.get("fields", index))
            for index, name in enumerate(spec.columns)
        }
    )
    values = [null_if_missing(name).alias(name) for name in spec.columns]
    return parsed.select(LINE_NO, "file_name", "line_text", "malformed", *values)


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines from `split_csv_lines` output, with their raw text."""
    return parsed.where("malformed").select(LINE_NO, "file_name", "line_text")


def get_well_formed_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the well-formed rows from `split_csv_lines` output, in the delivery schema."""
    return parsed.where(~F.col("malformed")).select(LINE_NO, *spec.columns)


def parse_csv_lines(lines: DataFrame, spec: TableSpec, rejects: Table) -> DataFrame:
    """Parse CSV lines into columns, and write the raw text of malformed lines to `rejects`."""
    parsed = split_csv_lines(lines, spec)
    rejects.replace(get_malformed_lines(parsed))
    return parsed.drop("line_text")


def clean_and_flag_ids(delivery: DataFrame, spec: TableSpec) -> DataFrame:
    """Return typed rows with a `<column>_valid` flag for each checked column. The flag is null for null values."""
    flags = [
        F.when(F.col(name).isNotNull(), ~F.col(f"{name}_failed")).alias(f"{name}_valid")
        for name, cell_type in spec.cell_types.items()
        if cell_type.check
    ]
    return inspect_cells(delivery, spec).select(LINE_NO, *spec.columns, *flags)


def rescue_times(
    delivery: DataFrame, spec: TableSpec, formats: Mapping[str, str] = TIME_FORMATS
) -> DataFrame:
    """Return one row per timestamp that cleaning cannot parse, with its parsed value if one of `formats` matches."""
    parse_failures = [
        F.when(
            F.col(f"{name}_failed"),
            record(column_name=name, raw_value=F.col(f"{name}_text")),
        )
        for name, cell_type in spec.cell_types.items()
        if cell_type.data_type == TIME.data_type
    ]
    return (
        inspect_cells(delivery, spec)
        .select(LINE_NO, F.inline(F.array(*parse_failures)))
        .where(F.col("raw_value").isNotNull())
        .withColumn("reading", detect_time_format("raw_value", formats))
        .select(
            F.lit(spec.name).alias("table_name"),
            LINE_NO,
            "column_name",
            "raw_value",
            "reading.*",
        )
    )


def split_off_invalid_rows(
    delivery: DataFrame,
    spec: TableSpec,
    accepted: Table,
    quarantine: Table,
    strict: bool = False,
) -> None:
    """Write valid rows to `accepted` with typed values, and invalid rows to `quarantine` with raw values.

    Neither table is committed until both are staged and their row counts sum to the input count. With `strict`,
    any invalid row raises `InvalidDelivery`.
    """
    checked = inspect_cells(delivery, spec).withColumn(
        "failed_columns", failed_columns(spec)
    )
    is_valid = F.col("failed_columns") == ""
    valid = filter_without_pushdown(checked, is_valid).select(LINE_NO, *spec.columns)
    invalid = filter_without_pushdown(checked, ~is_valid).select(
        *raw_columns(spec), "failed_columns"
    )
    valid_metrics = Observation()
    invalid_metrics = Observation()
    row_count = F.count("*").alias("rows")
    valid = valid.observe(valid_metrics, row_count)
    invalid = invalid.observe(invalid_metrics, row_count)

    valid_segments, invalid_segments, input_count = run_concurrently(
        delivery.sparkSession,
        [
            partial(accepted.stage, valid),
            partial(quarantine.stage, invalid),
            delivery.count,
        ],
    )
    counts = {
        "accepted": valid_metrics.get["rows"],
        "quarantined": invalid_metrics.get["rows"],
    }
    if sum(counts.values()) != input_count:
        raise RuntimeError(
            f"{counts} do not add up to the {input_count} delivered rows"
        )
    if strict and counts["quarantined"]:
        raise InvalidDelivery(
            f"{counts['quarantined']} of {input_count} rows of {spec.name} are invalid"
        )
    quarantine.commit(invalid_segments, invalid.schema, counts)
    accepted.commit(valid_segments, valid.schema, counts)


@job
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw transaction files line by line, so that a malformed line does not affect other lines."""
    rejects = Table(spark, f"{scratch_folder(spark)}/rejects")
    return parse_csv_lines(DataFolder(spark, data_dir).csv_lines, TRANSACTIONS, rejects)


@job
def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw transaction rows to the table schema and flag malformed ids, without dropping or merging rows."""
    return clean_and_flag_ids(
        DataFolder(spark, data_dir).delivery(TRANSACTIONS), TRANSACTIONS
    )


@job
def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw user rows to the table schema, normalize gender values and flag malformed ids."""
    return clean_and_flag_ids(DataFolder(spark, data_dir).delivery(USERS), USERS)


@job
def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw product rows to the table schema, normalizing each barcode to a canonical number."""
    return DataFolder(spark, data_dir).cleaned(PRODUCTS)


@job
def recover_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw timestamps that are not ISO 8601, and parse those that match another known format."""
    data = DataFolder(spark, data_dir)
    return union_all(
        rescue_times(data.delivery(spec), spec) for spec in (TRANSACTIONS, USERS)
    )


@job
def validate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and invalid values in each source column."""
    data = DataFolder(spark, data_dir)
    return union_all(validate(data.delivery(spec), spec) for spec in TABLES)


@job
def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transaction delivery into accepted and quarantined rows, and return the quarantined rows."""
    scratch_dir = scratch_folder(spark)
    accepted = Table(spark, f"{scratch_dir}/accepted")
    quarantine = Table(spark, f"{scratch_dir}/quarantine")
    split_off_invalid_rows(
        DataFolder(spark, data_dir).delivery(TRANSACTIONS),
        TRANSACTIONS,
        accepted,
        quarantine,
    )
    return quarantine.read()
