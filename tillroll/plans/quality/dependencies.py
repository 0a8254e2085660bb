"""Profile candidate keys and approximate functional dependencies to help choose a deduplication key.

An eight-column table needs 224 dependency checks. To avoid shuffling or copying rows for every check, each row is
integer-encoded and shuffled once per column, keyed by its value. Each task then runs many checks by sorting arrays.

*Hot* values are excluded as shuffle keys because they have too many rows for one task. A determinant consists of a
*lead* column and a *partner* column, which may be the same. For each check, a row is counted in exactly one place:

| Hot values in the row | Counted by | Co-located rows |
| --- | --- | --- |
| Not the lead | The task for its lead value | The whole group |
| The lead, not the partner | The task for its partner value | The whole group |
| Both, not the dependent | The task for its dependent value | The group's rows with that value |
| All three | A separate aggregation over hot values | The group's rows with that value |
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

from tillroll.functions.dates import elapsed_seconds
from tillroll.functions.measures import or_zero, ratio
from tillroll.jobs import job
from tillroll.operators import union_all
from tillroll.operators.sizing import repartition_by_keys, estimate_num_partitions
from tillroll.operators.skew import skew_join, find_hot_keys
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import TABLES

_COUNT_COLUMNS = ("row_count", "group_count", "conflicting_groups", "violating_rows")
_CELL_COLUMNS = ("column", "value")
_GROUP_KEY = ("question", "lead_value", "partner_value")
# Partial aggregate of a group. Partials of the same group cover disjoint dependent values.
_PARTIAL_AGG_COLUMNS = ("rows", "commonest", "values")
# Task memory footprint of an integer-encoded row, expressed as a weight for `estimate_num_partitions`.
_ENCODED_WEIGHT = 0.2

# Maps (lead, partner) column indices to {dependent column index: check ID}.
_DependencyChecks = Mapping[tuple[int, int], Mapping[int, int]]


def dependencies(rows: DataFrame) -> DataFrame:
    """Return dependency metrics for each one- or two-column `determinant` and each other column as its `dependent`.

    `row_count` counts the rows that are non-null in all of these columns, including duplicates. These rows are grouped
    by determinant into `group_count` groups, of which `conflicting_groups` have multiple dependent values.
    `violating_rows` is the minimum number of rows to remove for the dependency to hold, and `strength` is the fraction
    remaining. All counts are exact. A determinant is a unique key if `group_count` equals `row_count`.
    """
    names, width = rows.columns, len(rows.columns)
    checks = _build_dependency_checks(width)
    aliases = [f"column_{i}" for i in range(width)]
    encoded = materialize(_encode_as_integers(rows.toDF(*aliases)).select(aliases))
    cells = filter_not_null(
        encoded.select("*", F.posexplode(F.array(*aliases)).alias(*_CELL_COLUMNS)),
        "value",
    )
    num_partitions = estimate_num_partitions(encoded, width * _ENCODED_WEIGHT)
    hot_keys = find_hot_keys(cells, _CELL_COLUMNS, num_partitions)
    hot_hashes = (
        [] if hot_keys is None else [key["_key_hash"] for key in hot_keys.collect()]
    )
    is_hot = [
        F.xxhash64(F.lit(i), name).isin(hot_hashes) for i, name in enumerate(aliases)
    ]

    partitioned = repartition_by_keys(
        cells.where(~F.xxhash64(*_CELL_COLUMNS).isin(hot_hashes)),
        _CELL_COLUMNS,
        num_partitions,
    )
    flagged = partitioned.drop("value").withColumns(
        {f"hot_{i}": flag for i, flag in enumerate(is_hot)}
    )
    counts = _count_within_partitions(flagged, checks, width)
    if hot_hashes:
        counts = materialize(counts)
        partials = (
            filter_not_null(counts, "rows")
            .select(*_GROUP_KEY, *_PARTIAL_AGG_COLUMNS)
            .unionByName(_aggregate_hot_partials(encoded, is_hot, checks))
        )
        counts = counts.unionByName(
            _merge_partial_aggregates(partials), allowMissingColumns=True
        )
    totals = counts.groupBy("question").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )

    check_labels = [
        {
            "question": check_id,
            "determinant": ",".join(names[i] for i in sorted({*pair})),
            "dependent": names[dependent],
        }
        for pair, check_ids in checks.items()
        for dependent, check_id in check_ids.items()
    ]
    return (
        rows.sparkSession.createDataFrame(pa.Table.from_pylist(check_labels))
        .join(totals, "question", "left")
        .select(
            "determinant",
            "dependent",
            *[or_zero(name).alias(name) for name in _COUNT_COLUMNS],
            (1 - ratio("violating_rows", "row_count")).alias("strength"),
        )
    )


def _build_dependency_checks(width: int) -> _DependencyChecks:
    """Enumerate all dependency checks for `width` columns, alternating the lead to balance checks across columns."""
    pairs = [
        pair if sum(pair) % 2 else pair[::-1]
        for pair in combinations_with_replacement(range(width), 2)
    ]
    return {
        pair: {
            dependent: pair_index * width + dependent
            for dependent in range(width)
            if dependent not in pair
        }
        for pair_index, pair in enumerate(pairs)
    }


def _count_within_partitions(
    cells: DataFrame, checks: _DependencyChecks, width: int
) -> DataFrame:
    """Per partition and check, compute `_COUNT_COLUMNS` over complete groups and partial aggregates for hot groups."""
    schema = pa.schema(
        [
            (name, pa.int64())
            for name in (*_GROUP_KEY, *_PARTIAL_AGG_COLUMNS, *_COUNT_COLUMNS)
        ]
    )

    def compute_group_stats(
        groups: np.ndarray, dependents: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the group IDs present, with each group's row count, mode frequency and distinct value count."""
        pairs = np.sort((groups << 32 | dependents)[dependents >= 0])
        run_starts = np.flatnonzero(np.diff(pairs, prepend=-1) != 0)
        run_groups = pairs[run_starts] >> 32
        run_lengths = np.diff(run_starts, append=len(pairs))
        group_starts = np.flatnonzero(np.diff(run_groups, prepend=-1) != 0)
        row_counts = np.diff(run_starts[group_starts], append=len(pairs))
        distinct_counts = np.diff(group_starts, append=len(run_lengths))
        return (
            run_groups[group_starts],
            row_counts,
            np.maximum.reduceat(run_lengths, group_starts),
            distinct_counts,
        )

    def evaluate_checks(table: pa.Table, column: int) -> Iterator[pa.Table]:
        """Yield partial aggregates and totals for the rows that were shuffled by their value in `column`."""
        encoded = [
            table[f"column_{i}"].combine_chunks().dictionary_encode()
            for i in range(width)
        ]
        codes = [
            array.indices.fill_null(-1).to_numpy().astype(np.int64) for array in encoded
        ]
        is_hot = [table[f"hot_{i}"].to_numpy() & (codes[i] >= 0) for i in range(width)]
        totals = []
        for (lead, partner), check_ids in checks.items():
            has_complete_groups = column in (lead, partner)
            if has_complete_groups:
                row_indices = np.flatnonzero(
                    codes[partner] >= 0 if column == lead else is_hot[lead]
                )
            else:
                row_indices = np.flatnonzero(is_hot[lead] & is_hot[partner])
            if not len(row_indices):
                continue
            groups, determinants = pd.factorize(
                codes[lead][row_indices] * len(table) + codes[partner][row_indices]
            )
            for dependent in check_ids if has_complete_groups else [column]:
                group_ids, row_counts, mode_counts, distinct_counts = (
                    compute_group_stats(groups, codes[dependent][row_indices])
                )
                if has_complete_groups:
                    counts = (
                        row_counts.sum(),
                        len(group_ids),
                        (distinct_counts > 1).sum(),
                        (row_counts - mode_counts).sum(),
                    )
                    totals.append(
                        {
                            "question": check_ids[dependent],
                            **dict(zip(_COUNT_COLUMNS, counts, strict=True)),
                        }
                    )
                else:
                    lead_codes, partner_codes = np.divmod(
                        determinants[group_ids], len(table)
                    )
                    group_keys = encoded[lead].dictionary.take(lead_codes), encoded[
                        partner
                    ].dictionary.take(partner_codes)
                    check_id_array = np.full(len(group_ids), check_ids[dependent])
                    yield pa.table(
                        [
                            check_id_array,
                            *group_keys,
                            row_counts,
                            mode_counts,
                            distinct_counts,
                        ],
                        [*_GROUP_KEY, *_PARTIAL_AGG_COLUMNS],
                    )
        yield pa.Table.from_pylist(totals, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches)
            columns = table["column"].to_numpy()
            for column in np.unique(columns).tolist():
                results = pa.concat_tables(
                    evaluate_checks(table.filter(columns == column), column),
                    promote_options="default",
                )
                yield from results.select(schema.names).combine_chunks().to_batches()

    return cells.mapInArrow(
        process_partition, ", ".join(f"`{name}` bigint" for name in schema.names)
    )


def _aggregate_hot_partials(
    encoded: DataFrame, is_hot: list[Column], checks: _DependencyChecks
) -> DataFrame:
    """Compute a partial aggregate per hot group and hot dependent value, pre-aggregating rows by their hot values."""
    hot_values = F.array(
        *[
            F.when(flag, F.col(name))
            for flag, name in zip(is_hot, encoded.columns, strict=True)
        ]
    )
    hot_counts = encoded.groupBy(hot_values.alias("codes")).count()
    check_specs = [
        [check_id, *pair, dependent]
        for pair, check_ids in checks.items()
        for dependent, check_id in check_ids.items()
    ]
    exploded = hot_counts.withColumn(
        "asked", F.explode(F.from_json(F.lit(str(check_specs)), "array<array<int>>"))
    )
    check_id_col, *column_indices = (F.col("asked")[i] for i in range(4))
    values = {
        name: F.get("codes", index)
        for name, index in zip((*_GROUP_KEY[1:], "value"), column_indices, strict=True)
    }
    grouped = filter_not_null(
        exploded.withColumns({"question": check_id_col, **values}), *values
    ).groupBy(*_GROUP_KEY, "value")
    partials = grouped.agg(F.sum("count").alias("rows"))
    return partials.select(
        *_GROUP_KEY, "rows", F.col("rows").alias("commonest"), F.lit(1).alias("values")
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge each group's partial aggregates into `_COUNT_COLUMNS`."""
    return partials.groupBy(*_GROUP_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.lit(1).alias("group_count"),
        (F.sum("values") > 1).cast("long").alias("conflicting_groups"),
        (F.sum("rows") - F.max("commonest")).alias("violating_rows"),
    )


def _encode_as_integers(rows: DataFrame) -> DataFrame:
    """Map each distinct value to an integer that is unique within its column. Strings are dictionary-encoded."""
    encodings = {
        field.name: _try_encode_directly(F.col(field.name), field.dataType)
        for field in rows.schema
    }
    string_columns = [name for name, encoding in encodings.items() if encoding is None]
    encoded = rows = rows.withColumns(
        encodings | {name: F.col(name).cast("string") for name in string_columns}
    )
    if not string_columns:
        return encoded
    distinct_strings = filter_not_null(
        rows.select(F.explode(F.array(*string_columns)).alias("text")), "text"
    ).distinct()
    dictionary = materialize(
        distinct_strings.withColumn("_code", F.monotonically_increasing_id())
    )
    for name in string_columns:
        encoded = skew_join(
            encoded,
            dictionary.withColumnRenamed("text", name),
            name,
            "left",
            probe=rows,
        )
        encoded = encoded.withColumn(name, F.col("_code")).drop("_code")
    return encoded


def _try_encode_directly(value: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return (value * 10**data_type.scale).cast("long")
    if isinstance(data_type, TimestampNTZType):
        return (
            elapsed_seconds(F.lit("1970-01-01").cast(data_type), value) * 10**6
        ).cast("long")
    return None


@job
def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each column and column pair determines every other column in each stored table."""
    data = DataFolder(spark, data_dir)
    results = run_concurrently(
        spark, [partial(dependencies, data.stored(spec)) for spec in TABLES]
    )
    table_results = zip(TABLES, results, strict=True)
    return union_all(
        df.select(F.lit(spec.name).alias("table_name"), "*")
        for spec, df in table_results
    )
