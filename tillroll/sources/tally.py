"""Per-key sums, maintained incrementally from signed deltas and bucketed so lookups read only a few buckets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sieve import bloom_semi_join
from tillroll.operators.sizing import estimated_bytes
from tillroll.sources.table import Segment, Table

_BUCKET_RANGE = 16, 4096
_SOURCE_BYTES_PER_BUCKET = 4 * 1024**3
_WRITES_PER_BUCKET = 16


def sum_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum all non-key columns by key, treating nulls as zero. Keys whose sums are all zero are dropped."""
    value_types = {name: dtype for name, dtype in rows.dtypes if name not in key}
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)
        for name, dtype in value_types.items()
    ]
    return (
        rows.groupBy(*key)
        .agg(*sum_exprs)
        .where(" OR ".join(f"`{name}` != 0" for name in value_types))
    )


def estimate_bucket_count(source: DataFrame) -> int:
    """Choose the bucket count for an aggregate table from the estimated size of `source`."""
    min_buckets, max_buckets = _BUCKET_RANGE
    return min(
        max(min_buckets, estimated_bytes(source) // _SOURCE_BYTES_PER_BUCKET),
        max_buckets,
    )


@dataclass(frozen=True)
class AggregateTable:
    """A snapshot of a table of sums at `version`, bucketed by a hash of the first `key` column.

    Deltas are always applied to this version, ignoring any later commits. The caller records the new version
    in its own commit, so deltas written before a failure are not double-counted on retry.
    """

    table: Table
    key: Sequence[str]
    version: int

    @classmethod
    def create(
        cls, table: Table, key: Sequence[str], rows: DataFrame, buckets: int
    ) -> AggregateTable:
        """Overwrite the table with the per-key sums of `rows`."""
        sums = sum_by_key(rows, key)
        table.commit(
            _stage_segments(table, sums, key, buckets),
            sums.schema,
            {"buckets": buckets},
        )
        return cls(table, key, table.version)

    def read(self) -> DataFrame:
        """Return the sums for all keys."""
        return sum_by_key(self.table.read(version=self.version), self.key)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the sums matching `keys`, reading only their buckets. `keys` must include the first key column."""
        buckets = [
            str(bucket) for (bucket,) in keys.select(self._bucket).distinct().collect()
        ]
        rows = self.table.read(buckets, self.version)
        return sum_by_key(bloom_semi_join(rows, keys, nulls_match=True), self.key)

    def add(self, deltas: DataFrame) -> AggregateTable:
        """Append signed deltas and return the new snapshot. Only buckets with too many segments are compacted."""
        schema = self.table.read((), self.version).schema
        deltas = sum_by_key(
            deltas.select([F.col(field.name).cast(field.dataType) for field in schema]),
            self.key,
        )
        segments = self.table.segments(self.version) + _stage_segments(
            self.table, deltas, self.key, self._buckets
        )
        segment_counts = Counter(segment.partition for segment in segments)
        if to_compact := [
            segment
            for segment in segments
            if segment_counts[segment.partition] > _WRITES_PER_BUCKET
        ]:
            compacted = self.table.stage(
                sum_by_key(self.table.read_segments(to_compact, schema), self.key),
                self._bucket,
            )
            segments = [
                segment
                for segment in segments
                if segment_counts[segment.partition] <= _WRITES_PER_BUCKET
            ] + compacted
        self.table.commit(segments, schema, self.table.notes(self.version))
        return replace(self, version=self.table.version)

    @property
    def _buckets(self) -> int:
        return self.table.notes(self.version)["buckets"]

    @property
    def _bucket(self) -> Column:
        return _bucket(self.key, self._buckets)


def _stage_segments(
    table: Table, sums: DataFrame, key: Sequence[str], buckets: int
) -> list[Segment]:
    """Stage `sums`. Aggregation already balances the tasks, so shuffle again only if each would write many files."""
    return table.stage(sums, _bucket(key, buckets), gather=buckets > min(_BUCKET_RANGE))


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(key[0]), F.lit(buckets))
