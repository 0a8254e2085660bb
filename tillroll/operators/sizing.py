"""Size estimates used to choose between execution plans. They never affect query results."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.scratch import materialize

_BROADCAST_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
# Below this many compressed bytes, task startup overhead outweighs the gain in parallelism.
_MIN_BYTES_PER_TASK = 256 * 1024
_ROWS_PER_RUN = 256
# A task that sorts its rows several times uses about 1 KB of memory per row.
_ROWS_PER_TASK = 200_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by `explain("cost")`."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a plain Parquet scan, which would not benefit from being materialized."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes one task reads from a splittable file."""
    return _bytes_setting(spark, "spark.sql.files.maxPartitionBytes")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, weight: float = 1) -> int | None:
    """Return the number of partitions needed to bound memory per task, or None if one is enough.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle partitions, so rows
    per task grow with the input. This function runs a row count instead. `weight` is the memory cost of a row
    relative to one that is sorted several times.
    """
    spark = rows.sparkSession
    needed = math.ceil(rows.count() * weight / _ROWS_PER_TASK)
    return (
        max(
            needed,
            min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
        )
        if needed > 1
        else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by `keys`. Spark chooses the partition count if `num_partitions` is None."""
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def repartition_by_range(
    rows: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    """Range-partition by `order_by`. Spark chooses the partition count if `num_partitions` is None."""
    return (
        rows.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else rows.repartitionByRange(*order_by)
    )


def fits_broadcast(rows: DataFrame, expansion_factor: int = 1) -> bool:
    """Return whether the estimated size times `expansion_factor` is within the broadcast join threshold."""
    return estimated_bytes(rows) * expansion_factor <= _bytes_setting(
        rows.sparkSession, _BROADCAST_LIMIT
    )


def with_size_stats(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup when accurate size statistics could allow Spark to broadcast it.

    Spark estimates a filter or an aggregate to be about as large as its input. By the time adaptive
    execution finds it small enough to broadcast, the other side of the join has already been shuffled.
    """
    broadcast_enabled = _bytes_setting(lookup.sparkSession, _BROADCAST_LIMIT) > 0
    return (
        materialize(lookup)
        if broadcast_enabled and not fits_broadcast(lookup)
        else lookup
    )


def repartition_small_scan(rows: DataFrame, position: Column) -> DataFrame:
    """Repartition a scan that is too small for Spark to split across cores. Large scans are not shuffled.

    Rows are partitioned in blocks of consecutive `position` values. Duplicates are usually adjacent, so they
    stay in one partition and can be partially aggregated before a shuffle.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows)
    target_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    scan_partitions = 1 + size_bytes // max(
        1, _bytes_setting(spark, "spark.sql.files.openCostInBytes")
    )
    if target_partitions <= 2 * scan_partitions:
        return rows
    return rows.repartition(target_partitions, F.floor(position / _ROWS_PER_RUN))


def _bytes_setting(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
