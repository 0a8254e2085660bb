"""Joins and group aggregations that handle data skew.

A key is hot when its rows would fill more than half of an average shuffle partition. Hot keys are
spread across several tasks; all other keys use the standard plan. Hot key detection affects only
partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import named
from tillroll.operators.sizing import (
    repartition_by_keys,
    fits_broadcast,
    is_plain_scan,
    with_size_stats,
    shuffle_partitions,
)
from tillroll.scratch import materialize

# Adds named group aggregates to every row: (rows, keys, **aggregates) -> rows.
AddTotals = Callable[..., DataFrame]

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10
_SALT_BUCKETS_PER_PARTITION = 8
# Size estimates are in compressed bytes. Spark may abandon a broadcast if the data is larger at runtime.
_MEMORY_EXPANSION_FACTOR = 16
_NEVER_HOT = "never_hot"

_known_hot_keys: ContextVar[dict[tuple[int, int], pa.Table] | None] = ContextVar(
    "hot_keys", default=None
)


@contextmanager
def remembering_hot_keys() -> Iterator[None]:
    """Cache hot key detection within this context, so the same key columns of a plan are sampled only once."""
    outer_cache = _known_hot_keys.get()
    token = _known_hot_keys.set({} if outer_cache is None else outer_cache)
    try:
        yield
    finally:
        _known_hot_keys.reset(token)


def mark_unskewed(rows: DataFrame, key: str) -> DataFrame:
    """Mark the `key` column as having no hot values, so that `skew_join` skips salting."""
    return rows.withMetadata(key, {_NEVER_HOT: True})


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame | None:
    """Return each hot key's `_key_hash` and salt bucket count (`_lanes`), or None if there are no hot keys.

    Fewer than two keys per shuffle partition can be hot, regardless of data size, and each takes
    twelve bytes. This bound makes the result safe to collect and broadcast. Pass `num_partitions`
    if the rows will be shuffled into more partitions than the session default.
    """
    rows = rows.select(*keys)
    cache = _known_hot_keys.get()
    partitions = max(shuffle_partitions(rows.sparkSession), num_partitions or 1)
    if cache is None:
        hot_keys = _probe(rows, partitions)
    else:
        cache_key = (rows.semanticHash(), partitions)
        hot_keys = cache[cache_key] = (
            cache[cache_key] if cache_key in cache else _probe(rows, partitions)
        )
    return (
        F.broadcast(rows.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def _probe(keys: DataFrame, partitions: int) -> pa.Table:
    sample = keys.sample(fraction=_SAMPLE_FRACTION, seed=1)
    key_counts = sample.groupBy(F.xxhash64(*keys.columns).alias("_key_hash")).count()
    partitions_filled = (
        F.col("count") * partitions / key_counts.agg(F.sum("count")).scalar()
    )
    return (
        key_counts.where(
            (F.col("count") >= _MIN_SAMPLE_HITS) & (partitions_filled > 0.5)
        )
        .select(
            "_key_hash",
            F.ceil(partitions_filled * _SALT_BUCKETS_PER_PARTITION)
            .cast("int")
            .alias("_lanes"),
        )
        .toArrow()
    )


def is_tiny_lookup(lookup: DataFrame) -> bool:
    """Return whether `lookup` is far enough below the broadcast threshold for `skew_join` to assume no shuffle."""
    return fits_broadcast(lookup, _MEMORY_EXPANSION_FACTOR)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    probe: DataFrame | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Join `lookup` to `rows`, salting skewed join keys where needed.

    Salting is skipped if the lookup is well below the broadcast threshold, since Spark will broadcast it,
    or if `rows` is within the threshold, since it cannot overload a task. Otherwise the rows of each hot
    key are split into salt buckets, and only that key's lookup rows are replicated to every bucket.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        nulls_match: Whether to compare join keys with null-safe equality.
        probe: A DataFrame with the same keys as `rows` that is cheaper to sample for hot keys, such as
            the source table of `rows` before earlier joins.
        bulky: Whether either side is much larger in memory than Spark estimates, as with exploded rows
            or token arrays. If so, only a lookup well below the threshold is broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how in ("inner", "left_semi") and not nulls_match:
        for key in keys:
            rows = rows.where(F.col(key).isNotNull())
    probe = rows if probe is None else probe
    is_unskewed = any(_NEVER_HOT in rows.schema[key].metadata for key in keys)
    is_tiny = is_tiny_lookup(lookup)
    skip_salting = is_unskewed or is_tiny or (not bulky and fits_broadcast(probe))
    strategy = ("broadcast" if is_tiny else "merge") if bulky else None
    hot_keys = None if skip_salting else find_hot_keys(probe, keys)
    if hot_keys is None:
        return _join(rows, lookup, keys, how, nulls_match, strategy)

    is_hot = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    ) == F.col("_key_hash")
    salt = F.coalesce(F.pmod(_stable_salt(rows), F.col("_lanes")).cast("int"), F.lit(0))
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_lanes", F.lit(1)) - 1))
    salted_rows = rows.join(hot_keys, is_hot, "left").select(
        *rows.columns, salt.alias("_lane")
    )
    replicated_lookup = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, all_salts.alias("_lane")
    )
    return _join(
        salted_rows, replicated_lookup, [*keys, "_lane"], how, nulls_match, strategy
    ).drop("_lane")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window aggregation that scales to groups of any size.

    Null keys form their own group. No task has to hold an entire group.
    """
    rows = rows if is_plain_scan(rows) else materialize(rows)
    return skew_join(
        rows,
        with_size_stats(rows.groupBy(*keys).agg(*named(aggregates))),
        keys,
        nulls_match=True,
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, AddTotals], DataFrame],
    combiner: Callable[[DataFrame], DataFrame] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Apply `transform(rows, add_totals)`, which must not combine rows with different `keys`.

    Cold (non-hot) keys are shuffled once, and the transform's aggregations need no further shuffle.
    Hot keys are not co-located: their totals are pre-aggregated and joined back. Before that, an
    optional `combiner` may reduce their rows in any way that preserves the transform's result.
    `partitions` sets the partition count for cold keys; by default Spark chooses it.
    """
    hot_keys = find_hot_keys(rows, keys, partitions)
    if hot_keys is None:
        return transform(
            repartition_by_keys(rows, keys, partitions), _with_window_totals
        )
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    cold = transform(
        repartition_by_keys(rows.join(hot_keys, is_hot, "left_anti"), keys, partitions),
        _with_window_totals,
    )
    hot_rows = rows.join(hot_keys, is_hot, "left_semi")
    return cold.unionByName(
        transform(combiner(hot_rows) if combiner else hot_rows, with_group_totals)
    )


def _with_window_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def _stable_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is deterministic across task retries.

    A random salt would send recomputed rows to different buckets, dropping some and duplicating others.
    The partition id spreads out identical rows. Floating-point columns are excluded because a recomputed
    sum may differ in its last digit.
    """
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if not any(part in dtype for part in ("double", "float", "map<"))
    ]
    return F.xxhash64(F.spark_partition_id(), *hash_cols)


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    nulls_match: bool,
    strategy: str | None,
) -> DataFrame:
    lookup = lookup.hint(strategy) if strategy else lookup
    if not nulls_match:
        return rows.join(lookup, keys, how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
