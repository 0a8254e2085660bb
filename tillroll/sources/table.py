"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure in between loses
the table. Here, each write goes to a new directory and becomes visible only when a commit file references it:

    <location>/data/<write id>/[part=<value>/]*.parquet
    <location>/commits/<number>.json

Files are never deleted, so previously read DataFrames stay valid. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions import ColumnOrName
from tillroll.functions.dates import truncate_to_month
from tillroll.sources.folders import Folder

CommitMetadata = Mapping[str, Any]

# Ids make up most of each row, and Spark's default codec does not compress random digits.
COMPRESSION = "zstd"

_PARTITION = "part"
_UNDATED_PARTITION = "undated"
# Compact a partition's last _SMALL_APPENDS segments when their total size is below _SMALL_BYTES.
_SMALL_APPENDS, _SMALL_BYTES = 16, 128 * 1024**2


class Segment(NamedTuple):
    """A directory of Parquet files, relative to the table location, and its partition, if any."""

    path: str
    partition: str | None


def month_partition(time_col: ColumnOrName) -> Column:
    """Return the month partition name for a timestamp. Null timestamps go to a dedicated partition."""
    return F.coalesce(
        truncate_to_month(time_col).cast("string"), F.lit(_UNDATED_PARTITION)
    )


def collect_month_partitions(rows: DataFrame, time_col: str) -> list[str]:
    """Collect the sorted, distinct month partitions of `rows`. The result is bounded by the number of months."""
    return sorted(
        month
        for (month,) in rows.select(month_partition(time_col)).distinct().collect()
    )


class Table:
    """A versioned table at `location`, which does not have to exist yet.

    `notes` holds small JSON commit metadata, such as audit counts or the last applied batch id. It is
    committed atomically with the data, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location, self.address = self._folder.location, self._folder.address
        self._version = max(
            (int(name.removesuffix(".json")) for name in self._folder.names("commits")),
            default=0,
        )

    @property
    def version(self) -> int:
        """The latest version, which equals the number of commits."""
        while self._folder.has(_get_commit_path(self._version + 1)):
            self._version += 1
        return self._version

    def exists(self) -> bool:
        """Return whether the table has at least one commit. Uncommitted files are ignored."""
        return self.version > 0

    def notes(self, version: int | None = None) -> CommitMetadata:
        """Return the commit metadata of `version` (default: latest)."""
        return self._commit(version or self.version)["notes"] if self.exists() else {}

    def segments(self, version: int | None = None) -> list[Segment]:
        """Return the segments of `version` (default: latest), oldest first."""
        return (
            [
                Segment(*entry)
                for entry in self._commit(version or self.version)["segments"]
            ]
            if self.exists()
            else []
        )

    def piles(
        self, new_segments: Sequence[Segment] = ()
    ) -> dict[str | None, list[Segment]]:
        """Group the current segments and `new_segments` by partition, oldest first."""
        return _group_segments_by_partition([*self.segments(), *new_segments])

    def size(self, segment: Segment) -> int:
        """Return the total size of a segment's files in bytes."""
        return self._folder.size(segment.path)

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given `partitions` (default: all) at `version` (default: latest)."""
        commit = self._commit(version) if version else self._latest()
        segments = [
            Segment(*entry)
            for entry in commit["segments"]
            if partitions is None or entry[1] in partitions
        ]
        return self.read_segments(segments, StructType.fromJson(commit["schema"]))

    def read_segments(
        self, segments: Iterable[Segment], schema: StructType
    ) -> DataFrame:
        """Read the given segments, whether or not they are committed."""
        return self.spark.read.schema(schema).parquet(
            *[f"{self.location}/{segment.path}" for segment in segments]
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Column | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the entire table with `rows`."""
        self.commit(self.stage(rows, partition_by), rows.schema, notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: Column,
        partitions: Collection[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving the files of other partitions unchanged."""
        unchanged = [
            segment
            for segment in self.segments()
            if segment.partition not in partitions
        ]
        if any(segment.partition is None for segment in unchanged):
            raise ValueError(
                f"The table at {self.location} is not divided into partitions"
            )
        self.commit(unchanged + self.stage(rows, partition_by), rows.schema, notes)

    def append(
        self,
        rows: DataFrame,
        partition_by: Column | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append `rows` to the table."""
        self.commit(
            self.folded(self.segments(), self.stage(rows, partition_by), rows.schema),
            rows.schema,
            notes,
        )

    def folded(
        self,
        existing_segments: list[Segment],
        new_segments: list[Segment],
        schema: StructType,
    ) -> list[Segment]:
        """Combine the segments and compact small appends, so commit size tracks data volume, not append count."""
        segments_by_partition = _group_segments_by_partition(
            [*existing_segments, *new_segments]
        )
        for partition in (segment.partition for segment in new_segments):
            recent_segments = segments_by_partition[partition][-_SMALL_APPENDS:]
            if (
                len(recent_segments) == _SMALL_APPENDS
                and sum(map(self.size, recent_segments)) < _SMALL_BYTES
            ):
                (compacted,) = self.stage(
                    self.read_segments(recent_segments, schema).hint("rebalance")
                )
                segments_by_partition[partition][-_SMALL_APPENDS:] = [
                    Segment(compacted.path, partition)
                ]
        return [
            segment
            for segments in segments_by_partition.values()
            for segment in segments
        ]

    def stage(
        self, rows: DataFrame, partition_by: Column | None = None, gather: bool = True
    ) -> list[Segment]:
        """Write `rows` to new segments that are invisible to readers until committed.

        `gather` rebalances the rows by partition, which costs a shuffle. Without it, each task writes a file to
        every partition it has rows for, which suits tables with few partitions.
        """
        path = f"data/{uuid.uuid4().hex}"
        target = f"{self.location}/{path}"
        if partition_by is None:
            rows.write.option("compression", COMPRESSION).parquet(target)
            return [Segment(path, None)]
        partitioned_df = rows.withColumn(_PARTITION, partition_by)
        # Rebalancing spreads a large partition over many tasks and keeps a small one in one file.
        partitioned_df = (
            partitioned_df.hint("rebalance", _PARTITION) if gather else partitioned_df
        )
        partitioned_df.write.option("compression", COMPRESSION).partitionBy(
            _PARTITION
        ).parquet(target)
        return [
            Segment(f"{path}/{name}", name.partition("=")[2])
            for name in self._folder.names(path)
        ]

    def commit(
        self,
        segments: list[Segment],
        schema: StructType,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically commit a new table version consisting of `segments`."""
        manifest = {
            "schema": schema.jsonValue(),
            "segments": segments,
            "notes": dict(notes or {}),
        }
        self._folder.publish_text(
            _get_commit_path(self.version + 1), json.dumps(manifest)
        )

    def superseded_folders(self, min_version: int) -> list[str]:
        """List data directories unreferenced from `min_version` onward. Delete them only while no writer is active."""
        versions = range(min_version, self.version + 1)
        referenced = {
            segment.path.split("/")[1]
            for version in versions
            for segment in self.segments(version)
        }
        return [
            f"{self.location}/data/{name}"
            for name in self._folder.names("data")
            if name not in referenced
        ]

    def _latest(self) -> dict[str, Any]:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.location}")
        return self._commit(self._version)

    def _commit(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_get_commit_path(version)))


def _group_segments_by_partition(
    segments: Iterable[Segment],
) -> dict[str | None, list[Segment]]:
    segments_by_partition = defaultdict(list)
    for segment in segments:
        segments_by_partition[segment.partition].append(segment)
    return segments_by_partition


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"
