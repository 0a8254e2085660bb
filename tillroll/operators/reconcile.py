"""Detect and reconcile duplicates among cleaned rows.

One survivorship rule reduces a group of rows to a single survivor. If no column has two different non-null
values, the rows are merged and each column takes its only value. Otherwise they conflict, and the latest
row is kept unchanged. The rule needs only each column's minimum and maximum and the latest
row, so it runs as an ordinary aggregation: a hot entity's rows are combined map-side before the shuffle, a
group of any size takes constant space, and the physical row order does not matter.

All functions expect rows with a unique `line_no` and the columns of their table spec.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import concat_matching_names
from tillroll.functions.measures import named, record
from tillroll.operators.cleaning import drop_null_entities
from tillroll.operators.sizing import estimate_num_partitions
from tillroll.operators.skew import AddTotals, apply_per_key, with_group_totals
from tillroll.specs import LINE_NO, TableSpec

# Extra grouping key: the line number if the row's entity is null, otherwise null. It keeps those rows
# in separate groups and distributes them evenly, instead of sending all null keys to one task.
_NULL_ENTITY_KEY = "_alone"


class _SurvivorshipRule(NamedTuple):
    """Group aggregates, plus the expressions that derive the conflict flag and the survivor from them."""

    aggregates: dict[str, Column]
    conflicted: Column
    survivor: Column


def column_conflicts(name: str) -> Column:
    """Build an aggregate that is true if the group has two different non-null values in the column."""
    return ~F.min(name).eqNullSafe(F.max(name))


def mark_duplicates(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `group_size`, `first_line_no` and `is_duplicate`, computed over rows with the same duplicate key.

    Key comparison is null-safe, but a row with a null entity is never a duplicate.
    """

    def add_group_stats(df: DataFrame, add_totals: AddTotals) -> DataFrame:
        return add_totals(
            df,
            [_NULL_ENTITY_KEY, *spec.duplicate_key],
            group_size=F.count("*"),
            first_line_no=F.min(LINE_NO),
        )

    marked = _apply_per_entity(rows, spec, add_group_stats)
    return marked.select(
        *rows.columns,
        "group_size",
        "first_line_no",
        (F.col("group_size") > 1).alias("is_duplicate"),
    )


def list_conflicts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per item and conflicting column, with the minimum and maximum values as strings."""
    conflicts = [
        F.when(
            column_conflicts(name),
            record(
                column_name=name,
                least_value=F.min(name).cast("string"),
                greatest_value=F.max(name).cast("string"),
            ),
        )
        for name in spec.columns
        if name not in spec.item_key
    ]
    return (
        drop_null_entities(rows, spec)
        .groupBy(spec.item_key)
        .agg(F.count("*").alias("copies"), F.array(*conflicts).alias("_disagreements"))
        .select(*spec.item_key, "copies", F.inline("_disagreements"))
        .where(F.col("column_name").isNotNull())
    )


def reconcile_items(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate to one row per item, with its latest `line_no`, number of `copies` and `conflicted` flag.

    This is a single aggregation, so it also works on a stream. Batch input is shuffled before aggregating, except
    for hot entities, because an item's partial aggregates take three times the space of one of its rows.
    """

    def merge_duplicates(df: DataFrame, _: AddTotals | None = None) -> DataFrame:
        return _reduce_to_survivors(df, [*spec.item_key, _NULL_ENTITY_KEY], spec)

    items = (
        merge_duplicates(_init_copy_counts(rows, spec))
        if rows.isStreaming
        else _apply_per_entity(rows, spec, merge_duplicates)
    )
    return items.select(LINE_NO, *spec.columns, "copies", "conflicted")


def reconcile_entities(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Collapse each entity that has duplicates into a single row, flagged as `reconciled`.

    The survivor is built from the duplicate rows only: first per item, then across items. An entity with
    several items therefore keeps only one of them; `reconcile_items` keeps them all. Entities without
    duplicates and rows with a null entity pass through unchanged.
    """
    if set(spec.duplicate_key) == set(spec.item_key) == {spec.entity}:
        return reconcile_items(rows, spec).select(
            *spec.columns, (F.col("copies") > 1).alias("reconciled")
        )

    def deduplicate(df: DataFrame, add_totals: AddTotals) -> DataFrame:
        candidates = _flag_duplicates(df, spec, add_totals).where(
            F.col("_flagged") | ~F.col("_reconciled")
        )
        candidates = candidates.withColumn(
            "_passing", F.when(~F.col("_flagged"), F.col(LINE_NO))
        )
        entity_key = [spec.entity, _NULL_ENTITY_KEY, "_passing"]
        if spec.item_columns:
            candidates = _reduce_to_survivors(
                candidates, [*entity_key, *spec.item_columns], spec
            )
        return _reduce_to_survivors(candidates, entity_key, spec).select(
            *spec.columns, (F.col("copies") > 1).alias("reconciled")
        )

    pre_aggregate = partial(_collapse_exact_duplicates, spec=spec)
    return _apply_per_entity(rows, spec, deduplicate, pre_aggregate)


def keep_conflicting_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate like `reconcile_items`, but keep every distinct version of an item whose duplicates conflict."""
    key = [*spec.item_key, _NULL_ENTITY_KEY]
    has_conflict = reduce(or_, map(column_conflicts, spec.columns))
    versions = _collapse_exact_duplicates(_init_copy_counts(rows, spec), spec)
    versions = with_group_totals(versions, key, _disputed=has_conflict)
    versions = versions.withColumn(
        "_version", F.when(F.col("_disputed"), F.col(LINE_NO))
    )
    return _reduce_to_survivors(versions, [*key, "_version"], spec).select(
        LINE_NO,
        *spec.columns,
        "copies",
        F.col("_version").isNotNull().alias("conflicted"),
    )


def trace_reconciliation(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each row's outcome (`fate`) in `reconcile_entities` and the `lost_columns` whose values were discarded.

    A row is `untouched` if its entity has no duplicates. Otherwise a duplicate is `absorbed` if the
    survivor retains all its values and `overruled` if not, and any other row is `dropped_unflagged`.
    """
    values = tuple(name for name in spec.columns if name != spec.entity)
    rule = _build_survivorship_rule(values, "_survivor")
    is_duplicate = F.col("_flagged")
    is_reconciled = F.col("_reconciled")
    survivor = F.col("_survivor")
    is_lost = {
        name: is_reconciled
        & F.col(name).isNotNull()
        & ~F.col(name).eqNullSafe(survivor[name])
        for name in values
    }
    outcome = (
        F.when(~is_reconciled, "untouched")
        .when(~is_duplicate, "dropped_unflagged")
        .when(F.col("lost_columns") == "", "absorbed")
        .otherwise("overruled")
    )

    def find_lost_columns(df: DataFrame, add_totals: AddTotals) -> DataFrame:
        df = _flag_duplicates(df, spec, add_totals)
        df = df.withColumn(
            "_survivor", F.when(is_duplicate, F.struct(LINE_NO, *values))
        )
        for item_columns in [spec.item_columns, ()] if spec.item_columns else [()]:
            df = add_totals(
                df, [spec.entity, _NULL_ENTITY_KEY, *item_columns], **rule.aggregates
            )
            df = df.withColumn("_survivor", rule.survivor).drop(*rule.aggregates)
        return df.select(
            LINE_NO,
            spec.entity,
            "_flagged",
            "_reconciled",
            concat_matching_names(is_lost).alias("lost_columns"),
        )

    traced = _apply_per_entity(rows, spec, find_lost_columns)
    return traced.select(LINE_NO, spec.entity, outcome.alias("fate"), "lost_columns")


def _apply_per_entity(
    rows: DataFrame,
    spec: TableSpec,
    transform: Callable[[DataFrame, AddTotals], DataFrame],
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run `apply_per_key` by entity. The transforms sort several times, so the partition count scales with the input."""
    return apply_per_key(
        _init_copy_counts(rows, spec),
        [spec.entity, _NULL_ENTITY_KEY],
        transform,
        pre_aggregate,
        estimate_num_partitions(rows),
    )


def _init_copy_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Initialize `copies` to 1 and give each row with a null entity its own grouping key."""
    return rows.withColumns(
        {
            "copies": F.lit(1),
            _NULL_ENTITY_KEY: F.when(F.isnull(spec.entity), F.col(LINE_NO)),
        }
    )


def _collapse_exact_duplicates(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Collapse identical rows into one with their total `copies` and latest `line_no`."""
    return rows.groupBy(_NULL_ENTITY_KEY, *spec.columns).agg(
        F.max(LINE_NO).alias(LINE_NO), F.sum("copies").alias("copies")
    )


def _flag_duplicates(
    rows: DataFrame, spec: TableSpec, add_totals: AddTotals
) -> DataFrame:
    """Add `_flagged` (the row is a duplicate) and `_reconciled` (its entity has duplicates)."""
    entity_key = [spec.entity, _NULL_ENTITY_KEY]
    duplicate_key = list(dict.fromkeys([*entity_key, *spec.duplicate_key]))
    rows = add_totals(rows, duplicate_key, _group_size=F.sum("copies")).withColumn(
        "_flagged", F.col("_group_size") > 1
    )
    return add_totals(rows, entity_key, _reconciled=F.max("_flagged"))


def _reduce_to_survivors(
    rows: DataFrame, keys: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Reduce each group to its survivor. The result can be reduced again by a subset of the keys."""
    rule = _build_survivorship_rule(
        tuple(name for name in spec.columns if name not in keys)
    )
    aggregated = rows.groupBy(*keys).agg(
        F.sum("copies").alias("copies"), *named(rule.aggregates)
    )
    resolved = aggregated.select(
        *keys,
        "copies",
        rule.conflicted.alias("conflicted"),
        rule.survivor.alias("_survivor"),
    )
    return resolved.select(*keys, "copies", "conflicted", "_survivor.*")


@cache
def _build_survivorship_rule(
    values: tuple[str, ...], struct: str | None = None
) -> _SurvivorshipRule:
    """Build the rule over `line_no` and `values`, read as top-level columns or as fields of `struct` if given."""
    fields = {
        name: F.col(f"{struct}.{name}" if struct else name)
        for name in (LINE_NO, *values)
    }
    aggregates = {"_last": F.max(F.struct(*named(fields)))}
    for name in values:
        aggregates |= {
            f"_least_{name}": F.min(fields[name]),
            f"_greatest_{name}": F.max(fields[name]),
        }
    conflict_flags = (
        ~F.col(f"_least_{name}").eqNullSafe(F.col(f"_greatest_{name}"))
        for name in values
    )
    conflicted = reduce(or_, conflict_flags, F.lit(False))
    merged = F.struct(
        F.col("_last")[LINE_NO].alias(LINE_NO),
        *[F.col(f"_least_{name}").alias(name) for name in values],
    )
    return _SurvivorshipRule(
        aggregates, conflicted, F.when(conflicted, F.col("_last")).otherwise(merged)
    )
