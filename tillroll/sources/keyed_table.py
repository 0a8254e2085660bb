"""A table with one row per key, where upsert cost scales with the changes rather than the table size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.table import CommitMetadata, Segment, Table

_WRITTEN_IN = "_written_in"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: changes are appended to hash `buckets`, and reads return the latest row per `key`.

    When a bucket exceeds `max_segments` segments, its newest similarly sized segments are compacted into
    one. Each upsert compacts only a few buckets, and a large old segment is skipped until the newer ones
    add up to its size. Each row is therefore rewritten a logarithmic number of times, and the table is never
    rewritten all at once. The bucket count is fixed by the first upsert.
    """

    table: Table
    key: Sequence[str]
    max_segments: int = 16
    buckets: int = 16

    def upsert(
        self, changes: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Insert or replace rows by key. `changes` must be unique by key, and key matching is null-safe."""
        num_buckets = self.table.notes().get("buckets", self.buckets)
        versioned_df = changes.withColumn(_WRITTEN_IN, F.lit(self.table.version))
        buckets = self.table.piles(
            self.table.stage(
                versioned_df, F.pmod(F.xxhash64(*self.key), F.lit(num_buckets))
            )
        ).values()
        # Compaction merges at least half of a full bucket's segments, so this many per upsert prevents a backlog.
        for bucket in sorted(buckets, key=len, reverse=True)[
            : math.ceil(2 * num_buckets / self.max_segments)
        ]:
            if len(bucket) > self.max_segments:
                start = self._first_to_fold(bucket)
                (compacted,) = self.table.stage(
                    self._newest(
                        self.table.read_segments(bucket[start:], versioned_df.schema)
                    )
                )
                bucket[start:] = [Segment(compacted.path, bucket[0].partition)]
        segments = [segment for bucket in buckets for segment in bucket]
        self.table.commit(
            segments, versioned_df.schema, {**(metadata or {}), "buckets": num_buckets}
        )

    def read(self) -> DataFrame:
        """Return the latest row per key. Each bucket's oldest segment, eventually its largest, is only filtered."""
        buckets = self.table.piles().values()
        schema = self.table.read(partitions=()).schema
        base_df = self.table.read_segments([bucket[0] for bucket in buckets], schema)
        delta_df = self.table.read_segments(
            [segment for bucket in buckets for segment in bucket[1:]], schema
        )
        unchanged_df = base_df.join(
            delta_df,
            [base_df[name].eqNullSafe(delta_df[name]) for name in self.key],
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest(delta_df)).drop(_WRITTEN_IN)

    def _first_to_fold(self, segments: list[Segment]) -> int:
        sizes = list(map(self.table.size, segments))
        start = (len(segments) - 1) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return start

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*df.drop(*self.key).columns)
        latest_df = df.groupBy(*self.key).agg(
            F.max_by(values, _WRITTEN_IN).alias("_newest")
        )
        return latest_df.select(*self.key, "_newest.*").select(df.columns)
