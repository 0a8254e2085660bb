"""Transaction history partitioned by scan month, with an index mapping each key to the months that contain it.

A redelivered receipt can be in any month. Without the index, finding it requires scanning every stored id.
With it, a delivery reads only the index buckets for its own keys, then only the months they point to.

The index stores line counts by key hash and month, so a receipt that changes month leaves no stale entry. A hash
collision causes an extra month to be read but does not affect results. Each history commit records the matching
index version, which keeps the two consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import union_all
from tillroll.operators.sieve import BloomFilter, bloom_semi_join, bloom_anti_join
from tillroll.operators.sizing import estimated_bytes, fits_broadcast, with_size_stats
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.table import (
    COMPRESSION,
    CommitMetadata,
    Segment,
    Table,
    month_partition,
)
from tillroll.sources.tally import AggregateTable, estimate_bucket_count

RECEIPT = "receipt_id"

_INDEX_KEY = ("key", "month")
_BYTES_PER_SLICE = 256 * 1024**3
_MOST_SLICES = 256


@dataclass(frozen=True)
class IndexedHistory:
    """A snapshot of the transaction lines in `table` at `version`.

    A large history also splits each month into *slices* by receipt hash, so correcting a receipt rewrites one
    slice instead of a whole month. A partition is either a month or one slice of a month.
    """

    table: Table
    version: int

    @classmethod
    def create(
        cls,
        table: Table,
        lines: DataFrame,
        columns: Sequence[str] = (RECEIPT,),
        slices: int | None = None,
    ) -> IndexedHistory:
        """Overwrite the history with `lines`, indexed by `columns`. The default slice count depends on input size."""
        slices = slices or min(
            1 + estimated_bytes(lines) // _BYTES_PER_SLICE, _MOST_SLICES
        )
        steps = [
            partial(_stage_segments, table, lines, slices),
            partial(_build_index, table, lines, columns),
        ]
        segments, index_metadata = run_concurrently(table.spark, steps)
        table.commit(
            segments, lines.schema, {"slices": slices, "index": index_metadata}
        )
        return cls(table, table.version)

    @classmethod
    def open(cls, table: Table) -> IndexedHistory:
        """Open the latest version of a table partitioned by scan month, building the index in one scan if missing."""
        if any(segment.partition is None for segment in table.segments()):
            raise ValueError(f"The table at {table.location} is not divided by month")
        if "index" not in table.notes():
            lines = table.read()
            metadata = {
                **table.notes(),
                "slices": 1,
                "index": _build_index(table, lines, [RECEIPT]),
            }
            table.commit(table.segments(), lines.schema, metadata)
        return cls(table, table.version)

    @property
    def index(self) -> AggregateTable:
        """The index table, holding the count of `lines` per hashed `key` and `month`."""
        return AggregateTable(
            _get_index_table(self.table), _INDEX_KEY, self._notes["index"]["version"]
        )

    def candidates(self, keys: DataFrame) -> DataFrame:
        """Return distinct `keys` (one indexed column) that may have lines. Most others are shuffled only as hashes."""
        key_hash = _hash_index_key(self._indexed_column(keys))
        if not fits_broadcast(keys):
            entries = self.index.lookup(
                materialize(keys.select(key_hash.alias("key")).distinct())
            )
            keys = BloomFilter(materialize(entries.select("key")), F.col("key")).passed(
                keys, key_hash
            )
        return materialize(keys.distinct(), COMPRESSION)

    def parts_with(self, keys: DataFrame) -> list[str]:
        """Return the partitions to read for lines matching `keys`, which must have a single indexed column."""
        column = self._indexed_column(keys)
        entries = self.index.lookup(keys.select(_hash_index_key(column).alias("key")))
        if column == RECEIPT:
            return _collect_partition_names(
                entries,
                _build_partition_name(
                    F.col("month"), F.col("key"), self._notes["slices"]
                ),
            )
        months = set(_collect_partition_names(entries, F.col("month")))
        return sorted(
            {
                name
                for _, name in self.table.segments(self.version)
                if name.partition(".")[0] in months
            }
        )

    def lines_with(self, *key_dfs: DataFrame) -> DataFrame:
        """Return each line matching any of `key_dfs` once. Each input must be one indexed column and cheap to read."""
        return union_all(self.lines_by_key(*key_dfs))

    def lines_by_key(self, *key_dfs: DataFrame) -> list[DataFrame]:
        """Like `lines_with`, but return one DataFrame per input, excluding lines matched by an earlier input."""
        matched_dfs = []
        for i, keys in enumerate(key_dfs):
            candidate_lines = self.table.read(self.parts_with(keys), self.version)
            lines = bloom_semi_join(candidate_lines, keys)
            for previous_keys in key_dfs[:i]:
                lines = skew_join(
                    lines,
                    previous_keys,
                    previous_keys.columns,
                    "left_anti",
                    probe=candidate_lines,
                )
            matched_dfs.append(lines)
        return matched_dfs

    def written_since(self, previous: IndexedHistory) -> DataFrame:
        """Read the segments added since `previous`, which hold all new lines and any lines rewritten with them."""
        segments = set(self.table.segments(self.version)) - set(
            self.table.segments(previous.version)
        )
        return self.table.read_segments(
            sorted(segments), self.table.read((), self.version).schema
        )

    def exchange(
        self,
        deletes: DataFrame,
        inserts: DataFrame,
        metadata: CommitMetadata,
        by: str = RECEIPT,
    ) -> None:
        """Delete all lines whose `by` value appears in `deletes` and add `inserts`, in a single commit.

        Both inputs must be cheap to read. Only partitions with deletes are rewritten; the rest are appended to.
        """
        slices = self._notes["slices"]
        columns = self._notes["index"]["columns"]
        rewrite_partitions = set(
            _collect_partition_names(deletes, _build_line_partition_name(slices))
        )
        keys = with_size_stats(deletes.select(by).distinct())
        existing_df = self.table.read(rewrite_partitions, self.version)
        retained_df = bloom_anti_join(existing_df, keys).select(existing_df.columns)
        output_df = retained_df.unionByName(inserts, allowMissingColumns=True)
        index_deltas = _build_index_entries(deletes, columns, -1).union(
            _build_index_entries(inserts, columns, 1)
        )
        steps = [
            partial(_stage_segments, self.table, output_df, slices),
            partial(self.index.add, index_deltas),
        ]
        staged, index = run_concurrently(self.table.spark, steps)
        unchanged = [
            segment
            for segment in self.table.segments(self.version)
            if segment.partition not in rewrite_partitions
        ]
        metadata = {
            **self._notes,
            **metadata,
            "index": {"columns": columns, "version": index.version},
        }
        self.table.commit(
            self.table.folded(unchanged, staged, output_df.schema),
            output_df.schema,
            metadata,
        )

    @property
    def _notes(self) -> CommitMetadata:
        return self.table.notes(self.version)

    def _indexed_column(self, keys: DataFrame) -> str:
        (column,) = keys.columns
        if column not in self._notes["index"]["columns"]:
            raise ValueError(
                f"The history at {self.table.location} is not indexed by {column}"
            )
        return column


def _stage_segments(table: Table, lines: DataFrame, slices: int) -> list[Segment]:
    """Stage `lines`. Months are few, so only sliced tables need a shuffle to avoid too many files per task."""
    return table.stage(lines, _build_line_partition_name(slices), gather=slices > 1)


def _build_index(
    table: Table, lines: DataFrame, columns: Sequence[str]
) -> CommitMetadata:
    index = AggregateTable.create(
        _get_index_table(table),
        _INDEX_KEY,
        _build_index_entries(lines, columns, 1),
        estimate_bucket_count(lines),
    )
    return {"columns": list(columns), "version": index.version}


def _get_index_table(table: Table) -> Table:
    return Table(table.spark, f"{table.location}/index")


def _build_index_entries(
    lines: DataFrame, columns: Sequence[str], sign: int
) -> DataFrame:
    keys = F.array(
        *[F.when(F.isnotnull(column), _hash_index_key(column)) for column in columns]
    )
    entries = lines.select(
        F.explode(keys).alias("key"), month_partition("scan_date").alias("month")
    )
    return entries.where(F.isnotnull("key")).withColumn(
        "lines", F.lit(sign).cast("long")
    )


def _hash_index_key(column: str) -> Column:
    return F.xxhash64(F.lit(column), F.col(column).cast("string"))


def _build_line_partition_name(slices: int) -> Column:
    return _build_partition_name(
        month_partition("scan_date"), _hash_index_key(RECEIPT), slices
    )


def _build_partition_name(month: Column, receipt_hash: Column, slices: int) -> Column:
    return (
        month
        if slices == 1
        else F.concat_ws(".", month, F.pmod(receipt_hash, F.lit(slices)))
    )


def _collect_partition_names(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the sorted, distinct partition names. The result is bounded by the number of months and slices."""
    return sorted(name for (name,) in df.select(partition_expr).distinct().collect())
