"""Utilities for running vectorized code in Spark tasks, on text batches sized to fit in executor memory."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.scratch import get_shared_root
from tillroll.sources.folders import TemporaryFolder

Batches = Iterator[pa.RecordBatch]
# One Arrow array, NumPy array or list per output column.
Columns = Sequence

# Intermediate arrays can use up to about 50x the memory of the input text.
SLICE_BYTES = 1 << 20
# Each batch is copied several times, off-heap and in the Python worker, so Spark's 64 MB default is too large for text.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12_000_000

_initialized_contexts: weakref.WeakSet = weakref.WeakSet()
# Cache local to each Python worker, keyed by step ID. Holds only the most recent step.
_worker_cache: dict[uuid.UUID, dict] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it to the executors via the shared folder, once per SparkContext."""
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
    if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = TemporaryFolder(spark, get_shared_root(spark))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.publish_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{zip_name}")
    _initialized_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition and cast the columns it yields to `schema`."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    step = uuid.uuid4()

    def process_partition(batches: Batches) -> Batches:
        with _worker_cache_scope(step):
            yield from (
                pa.record_batch(list(columns), schema=arrow_schema)
                for columns in func(batches)
            )

    return df.mapInArrow(process_partition, schema)


def get_worker_cache() -> dict:
    """Return the cache shared by the current step's tasks on this worker. Only valid inside `map_batches`."""
    (cache,) = _worker_cache.values()
    return cache


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers share memory with the executor JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace the text `column` with the columns in `added_schema`, for which `func` returns one value per row."""
    passthrough_schema = df.drop(column).schema

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, column):
            yield [*batch.drop_columns([column]).columns, *func(batch[column])]

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_schema, *StructType.fromDDL(added_schema)]),
    )


def slice_text_batches(
    batches: Batches, column: str = "text", slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about `slice_bytes` of `column` each. Individual values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_cost(sizes, slice_bytes):
            yield batch.slice(start, end - start)


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) ranges that each cost at most `budget`, excluding their last item."""
    bucket_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(costs)]
    )


@contextmanager
def _worker_cache_scope(step: uuid.UUID) -> Iterator[None]:
    """Evict the previous step's cache and release unused memory, since workers are reused across tasks."""
    if step not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[step] = {}
        release_memory()
    yield
    release_memory()
