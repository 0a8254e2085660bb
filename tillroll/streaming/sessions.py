"""Streaming sessionization of each user's scans.

Time is divided into fixed slots the length of the session gap. A user's scans in one slot always belong to
the same session, so sessions can be computed from one row per user and slot. The work per user is thus bounded
by the time range even under skew, whereas Spark's session windows would sort all of a user's rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import ColumnOrName
from tillroll.functions.dates import elapsed_seconds
from tillroll.functions.measures import as_double
from tillroll.jobs import job
from tillroll.operators.sizing import estimated_bytes
from tillroll.operators.skew import skew_join
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize, scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources.data_folder import DataFolder
from tillroll.sources.table import Table
from tillroll.specs import TRANSACTIONS
from tillroll.streaming.feed import MicroBatch, FileFeed, replay

SESSION_GAP_SECONDS = 30 * 60

_BYTES_PER_PARTITION = 1024**3


@dataclass(frozen=True)
class PartitionScheme:
    """Partitions a table into periods of `days` days, each split into `buckets` hash buckets by user ID."""

    days: int = 1
    buckets: int = 16

    @classmethod
    def fitting(cls, history: DataFrame) -> PartitionScheme:
        """Return the most granular scheme for `history` that avoids creating too many small files."""
        num_partitions = max(
            history.sparkSession.sparkContext.defaultParallelism,
            estimated_bytes(history) // _BYTES_PER_PARTITION,
        )
        num_days = max(history.select(cls().period("scan_date")).distinct().count(), 1)
        return cls(
            math.ceil(num_days / num_partitions), math.ceil(num_partitions / num_days)
        )

    def period(self, timestamp: ColumnOrName) -> Column:
        """Return the index of the period containing `timestamp`."""
        return _slot(timestamp, self.days * 24 * 60 * 60)

    def bucket(self) -> Column:
        """Return the hash bucket for a row's `user_id`."""
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets))

    def part(self, period: ColumnOrName) -> Column:
        """Return the partition name for a row in the given period."""
        return F.concat_ws("_", period, self.bucket())

    def extents(
        self, intervals: DataFrame, start: ColumnOrName, end: ColumnOrName
    ) -> list[Row]:
        """Collect (bucket, start period, max end period) for the intervals, with at most one row per partition."""
        return (
            intervals.groupBy(self.bucket(), self.period(start))
            .agg(F.max(self.period(end)))
            .collect()
        )

    @staticmethod
    def parts(period_ranges: Iterable[tuple[int, int, int]]) -> set[str]:
        """Return the names of all partitions covered by the (bucket, first period, last period) ranges."""
        return {
            f"{period}_{bucket}"
            for bucket, first, last in period_ranges
            for period in range(first, last + 1)
        }


@dataclass(frozen=True)
class SessionTracker:
    """Maintains one row per session in `sessions`, stored in the `grid` partition of its first scan.

    A late row may extend a session or merge two. Distinct receipt counts are not additive, so `scans`
    stores totals per user, slot and receipt, from which only the changed sessions are recomputed.
    Each micro-batch reads the partitions near its rows and rewrites only those covered by a changed session.
    """

    scans: Table
    sessions: Table
    max_pause_seconds: int = SESSION_GAP_SECONDS
    grid: PartitionScheme = PartitionScheme()

    def start(self, feed: FileFeed) -> StreamingQuery:
        """Start or resume sessionizing the transactions from `feed`."""
        if (
            stored_layout := self.scans.notes().get("layout", self._layout)
        ) != self._layout:
            raise ValueError(
                f"The tables were written with the days, buckets and pause {stored_layout}"
            )
        transactions = filter_not_null(
            feed.read(TRANSACTIONS.schema), "user_id", "scan_date"
        )
        transactions = transactions.select(
            "user_id",
            "scan_date",
            "receipt_id",
            "final_sale",
            self._slot("scan_date").alias("slot"),
        )
        return feed.start(transactions, self.sessions, self._add)

    @property
    def _layout(self) -> list[int]:
        return [self.grid.days, self.grid.buckets, self.max_pause_seconds]

    def _add(self, batch: MicroBatch) -> None:
        steps = [
            partial(self._record_scans, batch),
            lambda: materialize(self._changed_spans(batch.rows)),
        ]
        _, intervals = run_concurrently(self.sessions.spark, steps)

        changed_sessions = intervals.where("opens_session").select(
            "user_id", "first_scan", "last_scan"
        )
        period_ranges = self.grid.extents(changed_sessions, "first_scan", "last_scan")
        lookback_periods = self._longest()
        for bucket, first, last in period_ranges:
            lookback_periods[bucket] = max(lookback_periods[bucket], last - first)
        partitions = self.grid.parts(period_ranges)
        updated_sessions = self._recount(changed_sessions, partitions)
        if self.sessions.exists():
            superseded_keys = intervals.where(~F.col("is_new")).select(
                "user_id", F.col("start").alias("first_scan")
            )
            updated_sessions = updated_sessions.unionByName(
                self.sessions.read(partitions).join(
                    superseded_keys, superseded_keys.columns, "left_anti"
                )
            )
        partition_col = self.grid.part(self.grid.period("first_scan"))
        self.sessions.replace_partitions(
            updated_sessions,
            partition_col,
            partitions,
            {**batch.notes, "longest": lookback_periods},
        )

    def _longest(self) -> list[int]:
        """Return each bucket's lookback: the maximum difference between a session's first and last period."""
        return self.sessions.notes().get("longest", [0] * self.grid.buckets)

    def _record_scans(self, batch: MicroBatch) -> None:
        if not batch.is_in(self.scans):
            totals = batch.rows.groupBy(
                "user_id",
                "slot",
                "receipt_id",
                self.grid.period("scan_date").alias("period"),
            )
            totals = totals.agg(
                F.count("*").alias("line_count"),
                F.sum("final_sale").alias("total_sales"),
            )
            self.scans.append(
                totals,
                self.grid.part("period"),
                {**batch.notes, "layout": self._layout},
            )

    def _changed_spans(self, transactions: DataFrame) -> DataFrame:
        """Return the intervals (new slots and existing sessions) that form each session changed by `transactions`.

        Each row has the interval's `start` and `end`, the `is_new` and `opens_session` flags, and the
        `first_scan` and `last_scan` of the session it now belongs to.
        """
        intervals = (
            _get_scan_time_ranges(transactions, "user_id", "slot")
            .drop("slot")
            .withColumn("is_new", F.lit(True))
        )
        if self.sessions.exists():
            intervals = intervals.union(
                self._within_reach(transactions).select(
                    "user_id", "first_scan", "last_scan", F.lit(False)
                )
            )

        user_window = Window.partitionBy("user_id").orderBy("start", "is_new")
        session_expiry = (
            F.max("end").over(user_window.rowsBetween(Window.unboundedPreceding, -1))
            + self._max_pause()
        )
        session_window = Window.partitionBy("user_id", "session_no")
        return (
            intervals.withColumn(
                "opens_session",
                F.coalesce(F.col("start") > session_expiry, F.lit(True)),
            )
            .withColumn("session_no", F.count_if("opens_session").over(user_window))
            .withColumn("first_scan", F.min("start").over(session_window))
            .withColumn("last_scan", F.max("end").over(session_window))
            .withColumn("is_changed", F.max("is_new").over(session_window))
            .where("is_changed")
            .drop("session_no", "is_changed")
        )

    def _within_reach(self, transactions: DataFrame) -> DataFrame:
        """Return existing sessions that overlap their user's new scan time range, padded by the session gap."""
        lower_bound = F.col("start") - self._max_pause()
        upper_bound = F.col("end") + self._max_pause()
        scan_time = F.col("scan_date")
        lookback_periods = self._longest()
        period_ranges = self.grid.extents(
            transactions, scan_time - self._max_pause(), scan_time + self._max_pause()
        )
        partitions = self.grid.parts(
            (bucket, first - lookback_periods[bucket], last)
            for bucket, first, last in period_ranges
        )
        is_within_gap = (F.col("last_scan") >= lower_bound) & (
            F.col("first_scan") <= upper_bound
        )
        return (
            self.sessions.read(partitions)
            .join(_get_scan_time_ranges(transactions, "user_id"), "user_id")
            .where(is_within_gap)
        )

    def _recount(self, sessions: DataFrame, partitions: set[str]) -> DataFrame:
        session_slots = sessions.withColumn(
            "slot",
            F.explode(F.sequence(self._slot("first_scan"), self._slot("last_scan"))),
        )
        return (
            skew_join(self.scans.read(partitions), session_slots, ["user_id", "slot"])
            .groupBy(sessions.columns)
            .agg(
                F.sum("line_count").alias("line_count"),
                F.count_distinct("receipt_id").alias("receipts"),
                as_double(F.sum("total_sales")).alias("total_sales"),
            )
        )

    def _slot(self, timestamp: str) -> Column:
        return _slot(timestamp, self.max_pause_seconds)

    def _max_pause(self) -> Column:
        return F.make_dt_interval(secs=F.lit(self.max_pause_seconds))


def _slot(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    epoch_seconds = F.floor(
        elapsed_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)
    ).cast("bigint")
    return F.floor(epoch_seconds / slot_seconds)


def _get_scan_time_ranges(transactions: DataFrame, *key_cols: str) -> DataFrame:
    return transactions.groupBy(*key_cols).agg(
        F.min("scan_date").alias("start"), F.max("scan_date").alias("end")
    )


@job
def stream_scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay transaction history, with restarts, and return all user sessions. Large ones indicate bulk scanning."""
    scratch_dir = scratch_folder(spark)
    history = DataFolder(spark, data_dir).transactions
    scans_table = Table(spark, f"{scratch_dir}/scans")
    sessions_table = Table(spark, f"{scratch_dir}/sessions")
    tracker = SessionTracker(
        scans_table, sessions_table, grid=PartitionScheme.fitting(history)
    )
    for feed in replay(history):
        tracker.start(feed).awaitTermination()
    return tracker.sessions.read()
