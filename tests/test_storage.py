"""Tests for tables, results, scratch space, CSV files and databases. The edge-case strings are synthetic."""

from __future__ import annotations

import csv
from contextlib import suppress
from datetime import date
from functools import partial
from itertools import count, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe, settings
from tillroll.scratch import (
    iterate_until,
    materialize,
    scratch_folder,
    scratch_scope,
    get_shared_root,
)
from tillroll.session import run_concurrently
from tillroll.sources.csv_delivery import CsvDelivery
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.table import Table, month_partition
from tillroll.specs import TEXT, TableSpec

NOTES_SPEC = TableSpec("notes", {"key": TEXT, "text": TEXT}, "key", ("key",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def session_without_shared_folder(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3), notes={"load": 1})
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.replace(
            spark.range(100).where(F.assert_true(F.col("id") < 99, "lost").isNull())
        )
    reopened = Table(spark, table.location)
    assert (reopened.read().count(), reopened.notes()) == (3, {"load": 1})


def test_staging_rows_does_not_create_table(spark, table):
    table.stage(spark.range(3))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_snapshot_remains_readable_after_table_is_replaced(spark, table):
    table.replace(spark.range(3))
    snapshot_df, (old_segment,) = table.read(), table.segments()
    table.replace(snapshot_df.where("id > 0"))
    assert (snapshot_df.count(), table.read().count()) == (3, 2)
    assert table.superseded_folders(table.version) == [
        f"{table.location}/{old_segment.path}"
    ]


def test_only_specified_partitions_are_replaced(spark, table):
    month = month_partition("day")
    table.replace(
        make_dataframe(
            spark, "day date", zip(["2024-01-05", "2024-02-05", "2024-03-05", None])
        ),
        month,
    )
    untouched_files = table.read(["2024-03-01", "undated"]).inputFiles()

    table.replace_partitions(
        make_dataframe(spark, "day date", [("2024-01-09",)]),
        month,
        ["2024-01-01", "2024-02-01"],
    )
    assert_same_rows(table.read(), [(date(2024, 1, 9),), (date(2024, 3, 5),), (None,)])
    assert set(untouched_files) < set(table.read().inputFiles())


def test_replace_partitions_rejects_unpartitioned_table(spark, table):
    days_df = make_dataframe(spark, "day date", [("2024-01-05",)])
    table.replace(days_df)
    with pytest.raises(ValueError, match="not divided"):
        table.replace_partitions(days_df, month_partition("day"), ["2024-01-01"])


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    # Spark splits shuffle partitions, so use two months that hash to different ones.
    small_month = "2024-01-01"
    large_month = "2024-02-01"
    df = spark.range(0, 400_000, 1, 16).withColumn("noise", F.xxhash64("id"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"}):
        table.replace(
            df, F.when(F.col("id") % 100 == 0, small_month).otherwise(large_month)
        )
    assert len(table.read([small_month]).inputFiles()) == 1
    assert len(table.read([large_month]).inputFiles()) >= 8


def test_upserts_overwrite_rows_and_are_compacted(spark, table):
    keyed_table = KeyedTable(table, ["key"], max_segments=3, buckets=1)
    expected = {}
    for changes in (
        {"a": "1", None: "1"},
        {"a": None, "b": "2"},
        {None: "3"},
        {"b": "4"},
        {"a": "5"},
    ):
        keyed_table.upsert(make_dataframe(spark, NOTES_SPEC.schema, changes.items()))
        expected |= changes
        assert_same_rows(keyed_table.read(), expected.items())
    assert len(table.segments()) == 2


def test_small_upserts_do_not_rewrite_base_segments(spark, table):
    def make_batch(num_rows: int, version: int):
        return spark.range(num_rows).withColumn(
            "noise", F.xxhash64("id", F.lit(version))
        )

    keyed_table = KeyedTable(table, ["id"], max_segments=4, buckets=4)
    keyed_table.upsert(make_batch(20_000, 0))
    base_segments = set(table.segments())
    for version in range(1, 9):
        segments_before = set(table.segments())
        keyed_table.upsert(make_batch(40, version))
        assert (
            len(
                {
                    segment.partition
                    for segment in segments_before - set(table.segments())
                }
            )
            <= 2
        )
    assert (
        base_segments < set(table.segments())
        and max(map(len, table.piles().values())) <= 5
    )
    assert_same_rows(
        keyed_table.read(),
        make_batch(20_000, 0).where("id >= 40").union(make_batch(40, 8)),
    )


def test_many_small_appends_are_compacted(spark, table):
    for i in range(17):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert len(table.segments()) == 2
    assert_same_rows(table.read(), spark.range(17))


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_is_optional_only_in_local_mode():
    assert get_shared_root(session_without_shared_folder("local[8]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session_without_shared_folder("yarn"))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *run_concurrently(spark, [partial(scratch_folder, spark)]),
        ]
    assert [
        Path(folder).exists()
        for folder in (outer_folder, *scoped_folders, scratch_folder(spark))
    ] == [True, False, False, True]


def test_iterate_until_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    folders_before = set(checkpoint_dir.iterdir())
    final_df = iterate_until(
        spark.range(4), lambda df: materialize(df).offset(1), lambda df: df.count() == 1
    )
    assert final_df.count() == len(set(checkpoint_dir.iterdir()) - folders_before) == 1


def test_csv_round_trip_preserves_text(spark, tmp_path):
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "😀",
        "a",
    ]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(tokens, repeat=length)
    ] + [None, "x" * 10**5]
    rows = [(line_no, text, text) for line_no, text in enumerate(texts)]
    delivery = CsvDelivery(spark, str(tmp_path))
    delivery.write(make_dataframe(spark, NOTES_SPEC.delivery_schema, rows), NOTES_SPEC)
    assert_same_rows(delivery.read(NOTES_SPEC), rows)


@pytest.mark.parametrize("broken_line", ["2,a,b,c", '2,"a,b'])
def test_malformed_csv_row_raises_instead_of_misaligning_columns(
    spark, tmp_path, broken_line
):
    (tmp_path / "notes.csv").write_text(f"line,key,text\n1,a,b\n{broken_line}\n3,a,b\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        CsvDelivery(spark, str(tmp_path)).read(NOTES_SPEC).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_plain_csv_rows_are_numbered_in_file_order(spark, tmp_path, caplog, multiline):
    (tmp_path / "notes.csv").mkdir()
    row_counts = {"a": 5, "b": 3000, "c": 0, "d": 700}
    for name, row_count in row_counts.items():
        lines = ["Any,Words", *(f"{name},{n}" for n in range(row_count))]
        (tmp_path / "notes.csv" / f"{name}.csv").write_bytes(
            "\r\n".join(lines).encode()
        )
    rows = [
        (name, str(n))
        for name, row_count in row_counts.items()
        for n in range(row_count)
    ]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual_df = CsvDelivery(
            spark, str(tmp_path), numbered=False, multiline=multiline
        ).read(NOTES_SPEC)
        assert_same_rows(
            actual_df, [(line_no, *row) for line_no, row in enumerate(rows, start=1)]
        )
    assert ("read by one task" in caplog.text) == multiline
