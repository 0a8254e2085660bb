"""Read and write CSV deliveries: one `<table name>.csv` file or folder per table, with a header in each file."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_lines import is_well_formed, split_fields, unquote
from tillroll.operators.ranking import with_place, with_running_totals
from tillroll.operators.sizing import estimated_bytes, with_size_stats, split_bytes
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize
from tillroll.sources.csv_records import join_records
from tillroll.sources.folders import Folder
from tillroll.sources.table import COMPRESSION
from tillroll.specs import LINE_NO, TableSpec

# RFC 4180: quotes are escaped by doubling, and backslashes and surrounding whitespace are part of the value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default `charToEscapeQuoteEscaping`, the parser drops NUL characters in quoted values.
READ_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST", "charToEscapeQuoteEscaping": '"'}

ROWS_PER_FILE = 1_000_000
_LINES_PER_CHUNK = 20_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvDelivery:
    """Reader and writer for the CSV files under `location`.

    Attributes:
        numbered: Whether each row starts with its `line_no`. If not, rows are numbered by file name,
            then by position within the file.
        multiline: Whether quoted values may contain line breaks. If so, each file is read by a single task
            unless `by_records` is set. Otherwise, large files are split across tasks.
        by_records: Whether to detect record boundaries first, so that large multiline files can be split.
            This costs one shuffle of the text. Unless `numbered` is set, each record gets the number of its
            first line, so the numbers are increasing but not consecutive.
    """

    spark: SparkSession
    location: str
    numbered: bool = True
    multiline: bool = True
    by_records: bool = False

    def has(self, spec: TableSpec) -> bool:
        """Check whether the delivery includes this table."""
        return Folder(self.spark, self.location).has(f"{spec.name}.csv")

    def write(self, rows: DataFrame, spec: TableSpec) -> None:
        """Write delivery rows as CSV files of at most `ROWS_PER_FILE` rows each."""
        columns = [LINE_NO, *spec.columns] if self.numbered else spec.columns
        rows.select(columns).write.options(
            **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        ).csv(self._path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read `line_no` and the declared columns as strings, mapping fields by position rather than by header.

        A row with the wrong number of fields fails the read, since its values would be misaligned.
        Use `read_lines` for files that may be malformed.
        """
        if self.by_records:
            return self._bound_strictly(self.read_lines(spec), spec)
        schema = spec.delivery_schema if self.numbered else spec.text_schema
        rows = self.spark.read.options(**READ_OPTIONS, multiLine=self.multiline).csv(
            self._path(spec), schema
        )
        if self.multiline and estimated_bytes(rows) > split_bytes(self.spark) * len(
            rows.inputFiles()
        ):
            log.warning(
                "Each large file of %s is read by one task. Loading it by records would split it",
                spec.name,
            )
        return rows if self.numbered else _number_in_file_order(rows)

    def write_lines(self, lines: DataFrame, spec: TableSpec) -> None:
        """Write `line_text` in `line_no` order, one file per `file_name`. Embedded line breaks become spaces.

        File names may contain characters that are invalid in paths, so each file is written to a partition
        directory named after the file name's sort rank and a sanitized, truncated copy of the name.
        """
        file_names = with_place(lines.select("file_name").distinct(), ["file_name"])
        safe_name = F.substring(F.regexp_replace("file_name", r"[^\w.-]", "_"), 1, 100)
        file_names = materialize(
            file_names.select(
                "file_name",
                F.format_string("%012d-%s", "place", safe_name).alias("file"),
            )
        )
        sorted_lines = (
            skew_join(lines, file_names, "file_name")
            .repartition("file")
            .sortWithinPartitions("file", LINE_NO)
        )
        sorted_lines.select(
            "file", F.translate("line_text", "\r\n", "  ")
        ).write.partitionBy("file").text(self._path(spec))

    def read_lines(self, spec: TableSpec) -> DataFrame:
        """Read unparsed lines as `line_no`, `file_name` and `line_text`. Large files are split across tasks.

        Lines are numbered by file path, then by position within the file. With `by_records`, lines
        spanned by a quoted value are merged into one row.
        """
        if self.by_records:
            return read_records(self.spark, self._path(spec))
        raw_lines = self.spark.read.text(self._path(spec), recursiveFileLookup=True)
        return _number_in_file_order(
            raw_lines.select(
                _file_path().alias("file_name"), F.col("value").alias("line_text")
            )
        )

    def _bound_strictly(self, records: DataFrame, spec: TableSpec) -> DataFrame:
        columns = [LINE_NO, *spec.columns] if self.numbered else spec.columns
        is_valid = is_well_formed("line_text", len(columns), min_fields=len(columns))
        malformed_error = F.raise_error(
            F.format_string("Malformed record in %s: %s", "file_name", "line_text")
        )
        fields = F.when(is_valid, split_fields("line_text")).otherwise(malformed_error)
        tokenized = drop_headers_and_blank_lines(records).withColumn("fields", fields)
        parsed = tokenized.withColumns(
            {
                name: unquote(F.get("fields", index))
                for index, name in enumerate(columns)
            }
        )
        value_columns = [F.nullif(name, F.lit("")).alias(name) for name in spec.columns]
        return materialize(parsed.select(F.col(LINE_NO).cast("long"), *value_columns))

    def _path(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}.csv"


def drop_headers_and_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's first line by `line_no`, regardless of its content."""
    headers = with_size_stats(
        lines.groupBy("file_name").agg(F.min(LINE_NO).alias(LINE_NO)).select(LINE_NO)
    )
    return lines.where(F.trim("line_text") != "").join(headers, LINE_NO, "left_anti")


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the records of a CSV file, or of all files under a folder, as `line_no`, `file_name` and `line_text`.

    Large files are split across tasks even if their values contain line breaks. Records end with LF or CRLF.
    `file_name` is the file's path relative to the folder.
    """
    raw_lines = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    root = re.sub(r"^[^/]*(//[^/]*)?", "", Folder(spark, location).address)
    relative_path = F.nullif(
        F.substr(_file_path(), F.instr(_file_path(), root) + len(root) + 1), F.lit("")
    )
    lines = raw_lines.select(
        F.coalesce(relative_path, F.substring_index(_file_path(), "/", -1)).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )
    # Many small chunks are distributed across tasks more evenly than a few whole splits.
    chunk_id = F.struct("split", F.floor(F.col(LINE_NO) / _LINES_PER_CHUNK))
    return join_records(_number_in_file_order(lines).withColumn("split", chunk_id))


def _file_path() -> Column:
    """Return the decoded path of a row's source file. Spark provides a URL-encoded path, which sorts differently."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _number_in_file_order(rows: DataFrame) -> DataFrame:
    """Number rows from 1 in file order. Only the file blocks are sorted, which avoids a global sort of the rows."""
    block = F.struct(_file_path().alias("file_path"), "_metadata.file_block_start")
    indexed_rows = rows.select(
        "*", block.alias("_block"), F.monotonically_increasing_id().alias("_row")
    )
    indexed_rows = materialize(indexed_rows, COMPRESSION)
    block_stats = indexed_rows.groupBy("_block").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    block_stats = with_running_totals(
        block_stats, ["_block"], _last_line=F.col("_size")
    )
    line_no = F.col("_last_line") - (F.col("_last_row") - F.col("_row"))
    return skew_join(indexed_rows, materialize(block_stats), "_block").select(
        line_no.alias(LINE_NO), *rows.columns
    )
