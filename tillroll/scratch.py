"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_single_machine
from tillroll.sources.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when its scope exits or, if unscoped, the application ends."""
    return _create_scoped_folder(spark).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit. DataFrames backed by them must not be used afterward."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from
    column pruning and are planned with actual size statistics instead of estimates.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession), compression)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate scratch folders it created."""
    folder = scratch_folder(spark)
    with scratch_scope():
        return _write_and_read(build(), folder)


def iterate_until(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Replace `state` with `step(state)` until `until(state)` is true. At most two states are on disk at a time."""
    spark = state.sparkSession
    folder = _create_scoped_folder(spark)
    state = _write_and_read(state, folder.location)
    while not until(state):
        previous_folder = folder
        folder = _create_scoped_folder(spark)
        with scratch_scope():
            state = _write_and_read(step(state), folder.location)
        previous_folder.remove()
    return state


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_root(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def _write_and_read(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    writer = (
        rows.write.option("compression", compression) if compression else rows.write
    )
    writer.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
