"""A streaming Parquet file source, with helpers for running checkpointed queries over it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.sizing import (
    estimated_bytes,
    shuffle_partitions,
    repartition_small_scan,
)
from tillroll.scratch import scratch_folder, scratch_scope
from tillroll.sources.folders import Folder
from tillroll.sources.table import CommitMetadata, Table
from tillroll.specs import LINE_NO

# Used unless the session overrides them. Spark's default state store keeps all state on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BYTES_PER_STATE_PARTITION = 32 * 1024**2

_query_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """The `rows` of one micro-batch. After a restart, Spark replays the last batch with the same id (`number`).

    Committing `notes` together with the batch's output lets a table detect batches it has already applied.
    """

    rows: DataFrame
    number: int

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata that marks this batch as applied."""
        return {"batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to `table`."""
        return table.notes().get("batch", -1) >= self.number


@dataclass(frozen=True)
class FileFeed:
    """A streaming source of files arriving in the directories that match `inbox`.

    Attributes:
        poll_every: The trigger interval, such as `"1 minute"`. If unset, the stream
            processes all available files and stops.
        max_files_per_batch: Limits the batch size when catching up on a backlog.
        partitions: The number of state partitions. Defaults to the session's shuffle partition count
            and is fixed when the stream first starts.
    """

    spark: SparkSession
    inbox: str
    poll_every: str | None = None
    max_files_per_batch: int = 10_000
    partitions: int | None = None

    def read(self, schema: str) -> DataFrame:
        """Read the incoming files as a streaming DataFrame."""
        return self.spark.readStream.load(
            self.inbox, "parquet", schema, maxFilesPerTrigger=self.max_files_per_batch
        )

    def start(
        self,
        stream_df: DataFrame,
        target: Table,
        apply_batch: Callable[[MicroBatch], None],
    ) -> StreamingQuery:
        """Start or resume a query that applies each micro-batch of updates from `stream_df` to `target` exactly once.

        `apply_batch` must finish by committing the batch's `notes` to `target`. The checkpoint is stored in the
        table's directory so that the two always stay together.
        """

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(batch_df, batch_id)
            if batch.is_in(target):
                # State is saved only when a batch is evaluated, so write a replayed batch to the noop sink.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(batch)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with self._stream_settings():
            return writer.start(checkpointLocation=f"{target.location}/progress")

    @contextmanager
    def _stream_settings(self) -> Iterator[None]:
        """Apply streaming settings temporarily. A query copies the session config at startup, so this is enough."""
        conf = self.spark.conf
        with _query_start_lock, ExitStack() as stack:
            settings = {
                name: conf.get(name, None) or value
                for name, value in _ROCKSDB_STATE_SETTINGS.items()
            }
            settings["spark.sql.shuffle.partitions"] = (
                self.partitions or shuffle_partitions(self.spark)
            )
            for name, value in settings.items():
                previous = conf.get(name, None)
                stack.callback(
                    partial(conf.unset, name)
                    if previous is None
                    else partial(conf.set, name, previous)
                )
                conf.set(name, value)
            yield


def batch_token(spark: SparkSession) -> Column:
    """Return a random token that is unique to a micro-batch and shared by all of its rows.

    It comes from a scalar subquery, which Spark evaluates once per batch and passes to every task, including
    retries. A batch replayed after a restart gets a new token, but also starts from the previous batch's state.
    """
    token = F.xxhash64(F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID")))
    return spark.range(1, numPartitions=1).select(token).scalar()


def replay(df: DataFrame, num_chunks: int = 3) -> Iterator[FileFeed]:
    """Deliver `df` to an input directory as files, one chunk at a time, yielding the feed after each chunk.

    Rows are split by `line_no` if present, otherwise in stored order. Running a stream after each chunk stops and
    resumes it between batches, as a scheduler would. Use this to backfill history through a stream.
    """
    spark = df.sparkSession
    position = F.col("_position")
    order_col = (
        F.col(LINE_NO) if LINE_NO in df.columns else F.monotonically_increasing_id()
    )
    indexed_df = df.withColumn("_position", order_col)
    bounds = indexed_df.approxQuantile(
        "_position", [chunk / num_chunks for chunk in range(1, num_chunks)], 0.01
    )
    indexed_df = repartition_small_scan(indexed_df, position)
    chunked_df = indexed_df.withColumn(
        "arrival", sum(((position > bound).cast("int") for bound in bounds), F.lit(0))
    )

    folder = Folder(spark, scratch_folder(spark))
    chunked_df.drop("_position").write.partitionBy("arrival").parquet(
        f"{folder.location}/waiting"
    )
    # Seed the input directory with an empty file so the stream gets a first batch even when `df` is empty.
    df.where(F.lit(False)).write.parquet(f"{folder.location}/inbox/opening")
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // _BYTES_PER_STATE_PARTITION,
    )
    feed = FileFeed(
        spark,
        f"{folder.location}/inbox/*",
        partitions=min(target_partitions, shuffle_partitions(spark)),
    )
    for chunk in range(num_chunks):
        if folder.has(f"waiting/arrival={chunk}"):
            folder.move(f"waiting/arrival={chunk}", f"inbox/{chunk}")
        yield feed
