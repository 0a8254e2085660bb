"""Ingestion of spreadsheet CSV exports with missing trailing fields, quoted line breaks and locale-specific dates."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean
from tillroll.operators.date_order import date_order_votes, with_iso_times
from tillroll.operators.ranking import with_place
from tillroll.operators.sizing import estimate_num_partitions
from tillroll.plans.loading.screening import get_malformed_lines, split_csv_lines
from tillroll.scratch import materialize, scratch_scope
from tillroll.session import run_concurrently
from tillroll.sources.csv_delivery import read_records
from tillroll.sources.table import COMPRESSION, Table
from tillroll.specs import LINE_NO, TRANSACTIONS, TableSpec

log = logging.getLogger(__name__)

_MAX_LOGGED_VOTES = 20
_LINES_PER_RANGE = 5_000


@scratch_scope()
def load_regional_files(
    source: str, target: Table, spec: TableSpec = TRANSACTIONS
) -> DataFrame:
    """Overwrite `target` with typed records from all CSV files under `source`, and return the date order votes.

    Rows are not deduplicated. Each has a `file_name` and a `record_no`, which starts at 1 after the header and skips
    blank lines. Fields map to columns by position, and missing fields are null. Two tables are written under the
    target: `date_orders` holds the votes, and `rejects` holds records with invalid quoting or too many fields.
    """
    date_orders, rejects = (
        Table(target.spark, f"{target.location}/{name}")
        for name in ("date_orders", "rejects")
    )
    parsed = split_csv_lines(read_records(target.spark, source), spec)
    parsed = materialize(
        parsed.withColumn("line_text", F.when(F.col("malformed"), F.col("line_text"))),
        COMPRESSION,
    )
    range_id = F.floor(F.col(LINE_NO) / _LINES_PER_RANGE)
    numbered = with_place(
        parsed.drop("line_text"),
        [LINE_NO],
        ["file_name"],
        estimate_num_partitions(parsed),
        range_id,
    )
    numbered = numbered.where(~F.col("malformed"))
    normalized = with_iso_times(
        numbered, spec.time_columns, infer_date_orders(parsed, spec, date_orders)
    )
    # `clean` passes the row identifier through, so pack the file name and record number into it.
    record_id = F.struct("file_name", F.col("place").alias("record_no"))
    typed = clean(normalized.withColumn(LINE_NO, record_id), spec).select(
        f"{LINE_NO}.*", *spec.columns
    )
    writes = [
        partial(target.stage, typed),
        partial(rejects.replace, get_malformed_lines(parsed)),
    ]
    segments, _ = run_concurrently(target.spark, writes)
    target.commit(segments, typed.schema)
    return date_orders.read()


def infer_date_orders(
    rows: DataFrame, spec: TableSpec, date_orders: Table
) -> DataFrame:
    """Infer the day/month order per file and timestamp column, and write the vote results to `date_orders`."""
    date_orders.replace(date_order_votes(rows, spec.time_columns))
    for vote in (
        date_orders.read().orderBy("file_name", "column_name").take(_MAX_LOGGED_VOTES)
    ):
        log.info("Date order in %s: %s", spec.name, vote.asDict())
    return date_orders.read()
