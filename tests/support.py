"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillroll.sources.table import Table
from tillroll.specs import PRODUCTS, TRANSACTIONS, USERS

TABLE_SCHEMAS = {
    "transaction_export": TRANSACTIONS.delivery_schema,
    "user_export": USERS.delivery_schema,
    "product_export": PRODUCTS.delivery_schema,
    "stored_transactions": TRANSACTIONS.schema,
    "stored_users": USERS.schema,
    "stored_products": PRODUCTS.schema,
    "transaction_csv_lines": "line_no bigint, file_name string, line_text string",
    "conflict_labels": "line_no bigint, accepted boolean",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}

Rows = Iterable[Sequence | Mapping]


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null; timestamps and decimals may be strings."""
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in re.findall(r"`?(\w+)`? (\S+?)(?:, |$)", schema)
    }
    rows = [
        row if isinstance(row, Mapping) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    string_columns = {
        name: [None if row.get(name) is None else str(row[name]) for row in rows]
        for name in types
    }
    return pa.table(
        {
            name: pa.array(string_columns[name], pa.string()).cast(dtype)
            for name, dtype in types.items()
        }
    )


def make_dataframe(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_folder(folder: Path, **tables: Rows) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def records(rows: DataFrame) -> list[dict]:
    """Collect the rows as dicts, using Arrow to avoid time zone conversion of timestamps."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in rows.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared to nine significant digits."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    with settings(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        with redirect_stdout(io.StringIO()) as output:
            rows.explain(mode)
    return output.getvalue()


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at_commit(table: Table, after: bool = False) -> Iterator[None]:
    """Simulate a job failure immediately before or after the commit to `table`."""
    original_commit = Table.commit

    def commit_with_failure(self: Table, *args) -> None:
        if after or self.location != table.location:
            original_commit(self, *args)
        if self.location == table.location:
            raise SimulatedJobFailure

    with patch.object(Table, "commit", commit_with_failure):
        yield


@contextmanager
def recording_reads() -> Iterator[dict[str, set]]:
    """Record which partitions are read, keyed by table location."""
    partitions_read = defaultdict(set)
    original_read = Table.read_segments

    def record_and_read(self: Table, segments, schema) -> DataFrame:
        partitions_read[self.location] |= {segment.partition for segment in segments}
        return original_read(self, segments, schema)

    with patch.object(Table, "read_segments", record_and_read):
        yield partitions_read


@contextmanager
def recording_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every path under `folder`."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if type(found) is not type(wanted):
        return False
    return (
        math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
        if isinstance(found, float)
        else found == wanted
    )
