"""Exact substring deduplication: remove long repeated byte sequences from a corpus using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the corpus is sharded to co-locate equal
*windows*, the substrings of the minimum length to remove. A window's *anchor* is its minimizer: the minimum
hash of its shorter substrings. Adjacent windows usually share an anchor and are shuffled together as one
*piece* of text. Anchors are counted first, and a piece whose anchor occurs only once is not shuffled.
Each shard sorts its suffixes, and a window is repeated if it is also a prefix of an adjacent suffix.
Hashes therefore only control partitioning; removal is based on exact byte comparison.

A passage shared by a third of all documents would skew its anchors' shards, so the pieces of a hot anchor
are salted into buckets (*lanes*) that are sorted separately. Most of their windows match within their own
lane. Each lane then emits its distinct windows, which are searched recursively with longer, more selective
anchors. The longest anchor is the window itself, so the skew is eventually eliminated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus
from tillroll.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges
from tillroll.llm.suffix_array import SuffixArray
from tillroll.llm.tasks import (
    Batches,
    Columns,
    split_by_cost,
    map_batches,
    slice_text_batches,
)
from tillroll.llm.words import mix64
from tillroll.operators.sieve import BloomFilter
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize, materialize_with_cleanup

# Long texts are hashed in overlapping chunks of this many windows, which also caps the size of a piece.
_WINDOWS_PER_CHUNK = 1 << 15
_HASH_BATCH_SIZE = 1 << 16
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Match length and shard size for exact substring deduplication.

    Attributes:
        window: A substring of this many bytes is removed if it also occurs at another position.
        shard_bytes: Approximate bytes of text per suffix array. Anchors that exceed it are salted into lanes of
            this size. Does not affect results.
    """

    window: int = 400
    shard_bytes: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < 4 * self.window <= self.shard_bytes:
            raise ValueError(
                "A window holds at least one byte, and a shard at least four windows"
            )

    @property
    def anchor_lengths(self) -> list[int]:
        """The anchor lengths for the initial pass and the subsequent recursive passes."""
        return sorted(
            {
                self.window - slack
                for slack in (self.window * 3 // 4, self.window // 16, 0)
            }
        )


DEFAULT_SEARCH = RepeatSearchConfig()


def remove_repeated_bytes(
    documents: DataFrame, search: RepeatSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 text size `n_bytes`, removed `spans` and `kept` bytes.

    A byte is removed if it is in a window that also occurs elsewhere, in the same or another document.
    All occurrences are removed, including the first, and matching uses the original input. Spans are maximal,
    sorted byte ranges `[start, end)`. A span boundary may split a character, so `kept` is binary.

    Null text is treated as empty, and text shorter than the window is unchanged. Any other text that appears in
    two rows is removed entirely, even if the rows are identical. Ids may be null or duplicated, other columns are
    ignored, and empty input produces no rows. Each text is loaded in full, using a few times its size in memory.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = _with_digest_key(documents.select("doc_id", data.alias("data")))
    texts = rows.where(F.length("data") >= search.window)
    repeated_spans = materialize_with_cleanup(
        rows.sparkSession,
        lambda: _merge_spans(_find_repeated_runs(texts, search.anchor_lengths, search)),
    )

    bloom_filter = BloomFilter(repeated_spans, F.col("key"))
    candidates = skew_join(
        bloom_filter.passed(rows, F.col("key")), repeated_spans, "key", "left"
    )
    deduplicated = map_batches(
        candidates.select(
            "doc_id", "data", F.coalesce("spans", F.array()).alias("spans")
        ),
        _remove_spans,
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, spans {_SPANS_TYPE}, kept binary",
    )
    unchanged = bloom_filter.stopped(rows, F.col("key")).select(
        "doc_id", F.length("data"), F.array().cast(_SPANS_TYPE), "data"
    )
    return deduplicated.union(unchanged)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in repeated 400-byte windows, with a digest of the remainder."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_bytes(Corpus(spark, data_dir).documents).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _with_digest_key(rows: DataFrame) -> DataFrame:
    """Add a digest of `data` as `key`. Wrapping it in `explode` stops Spark from recomputing it for each use."""
    return rows.withColumn(
        "key", F.explode(F.array(F.unhex(F.substring(F.sha2("data", 256), 1, 32))))
    )


def _find_repeated_runs(
    texts: DataFrame, anchor_lengths: Sequence[int], search: RepeatSearchConfig
) -> DataFrame:
    """Return runs of repeated windows as (`key`, `start`, `end`). Input rows (`key`, `data`) may be duplicated."""
    spark, (anchor_length, *remaining_lengths) = texts.sparkSession, anchor_lengths
    results = materialize_with_cleanup(
        spark,
        lambda: _search_shards(
            _pieces(_find_candidate_texts(texts, anchor_length, search)), search
        ),
    )
    repeated = results.where(F.isnull("data")).drop("data")
    unresolved = results.where(F.isnotnull("data"))
    if unresolved.isEmpty():
        return repeated

    fragments = _with_digest_key(
        unresolved.select(
            F.col("key").alias("text_key"), F.col("start").alias("offset"), "data"
        )
    )
    fragment_runs = materialize_with_cleanup(
        spark,
        partial(
            _find_repeated_runs, fragments, remaining_lengths or anchor_lengths, search
        ),
    )
    joined = skew_join(fragments.drop("data"), fragment_runs, "key")
    offset = F.col("offset")
    return repeated.union(
        joined.select("text_key", offset + F.col("start"), offset + F.col("end"))
    )


def _find_candidate_texts(
    texts: DataFrame, anchor_length: int, search: RepeatSearchConfig
) -> DataFrame:
    """Return the distinct texts that contain a repeated anchor, each with a list of the matching `pieces`."""
    extract_anchors = partial(
        _extract_piece_anchors, anchor_length=anchor_length, window=search.window
    )
    schema = "key binary, anchor bigint, start int, length int, hits int"
    piece_anchors = materialize(
        map_batches(texts.select("key", "data"), extract_anchors, schema)
    )
    anchor_stats = piece_anchors.groupBy("anchor").agg(
        F.sum("hits").alias("hits"), F.sum("length").alias("bytes")
    )
    n_lanes = F.ceil(F.col("bytes") / search.shard_bytes).alias("lanes")
    repeated_anchors = anchor_stats.where(F.col("hits") > 1).select("anchor", n_lanes)
    pieces_agg = F.collect_set(F.struct("anchor", "start", "length", "lanes")).alias(
        "pieces"
    )
    pieces_by_key = materialize(
        skew_join(piece_anchors, materialize(repeated_anchors), "anchor")
        .groupBy("key")
        .agg(pieces_agg)
    )
    candidates = BloomFilter(pieces_by_key, F.col("key")).passed(texts, F.col("key"))
    return (
        candidates.groupBy("key")
        .agg(F.count("*").alias("copies"), F.first("data").alias("data"))
        .join(pieces_by_key, "key")
    )


def _extract_piece_anchors(
    batches: Batches, anchor_length: int, window: int
) -> Iterator[Columns]:
    """Yield each piece's text key, anchor, start, length and `hits` (occurrences of the anchor in the piece)."""
    for batch in batches:
        texts = RaggedArray.from_binary(batch["data"])
        chunk_counts = (texts.lengths - window) // _WINDOWS_PER_CHUNK + 1
        rows = np.repeat(np.arange(len(texts)), chunk_counts)
        offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            * _WINDOWS_PER_CHUNK
        )
        chunk_starts = texts.bounds[rows] + offsets
        chunk_ends = np.minimum(
            chunk_starts + _WINDOWS_PER_CHUNK + window - 1, texts.bounds[rows + 1]
        )
        for low, high in split_by_cost(chunk_ends - chunk_starts, _HASH_BATCH_SIZE):
            data = np.concatenate(
                [
                    texts.values[chunk_starts[i] : chunk_ends[i]]
                    for i in range(low, high)
                ]
            )
            chunks = RaggedArray(
                data, lengths_to_bounds(chunk_ends[low:high] - chunk_starts[low:high])
            )
            chunk_ids, anchors, starts, lengths, hits = _find_anchor_runs(
                chunks, anchor_length, window
            )
            yield batch["key"].take(rows[low + chunk_ids]), anchors, offsets[
                low + chunk_ids
            ] + starts, lengths, hits


def _find_anchor_runs(
    chunks: RaggedArray, anchor_length: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, anchor, start, length and anchor count of each run of windows sharing an anchor."""
    hashes = _substring_hashes(chunks.values, anchor_length)
    hashes_per_window = window - anchor_length + 1
    anchors = _sliding_minimum(hashes, hashes_per_window)
    start_limits = chunks.bounds[1:] - window + 1
    run_bounds = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
        [chunks.bounds[:-1], start_limits],
    )
    chunk_ids = np.searchsorted(chunks.bounds, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] < start_limits[chunk_ids]
    chunk_ids = chunk_ids[in_bounds]
    starts = run_bounds[:-1][in_bounds]
    window_counts = np.diff(run_bounds)[in_bounds]
    hash_counts = window_counts + hashes_per_window - 1
    is_hit = hashes[concat_ranges(starts, hash_counts)] == np.repeat(
        anchors[starts], hash_counts
    )
    hits = np.add.reduceat(is_hit, lengths_to_bounds(hash_counts)[:-1], dtype=np.int64)
    return (
        chunk_ids,
        anchors[starts],
        starts - chunks.bounds[chunk_ids],
        window_counts + window - 1,
        hits,
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes. Each step combines two shorter, possibly overlapping substrings."""
    covered = min(1 << (length.bit_length() - 1), 8)
    hashes = mix64(np.ndarray(len(data) - covered + 1, f"<u{covered}", data, strides=1))
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _pieces(candidates: DataFrame) -> DataFrame:
    """Return one row per piece with its `data`, its `lane` and a `crowded` flag for anchors with multiple lanes."""

    def extract_pieces(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, "data"):
            texts, rows = batch["data"].to_pylist(), pc.list_parent_indices(
                batch["pieces"]
            )
            anchors, starts, lengths, n_lanes = batch["pieces"].flatten().flatten()
            locations = zip(
                *(column.to_numpy().tolist() for column in (rows, starts, lengths)),
                strict=True,
            )
            data = [
                texts[row][start : start + length] for row, start, length in locations
            ]
            yield batch["key"].take(rows), batch["copies"].take(
                rows
            ), starts, data, anchors, n_lanes

    schema = "key binary, copies bigint, start bigint, data binary, anchor bigint, lanes bigint"
    salted_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("key", "start"), "lanes")
    ).alias("lane")
    is_skewed = (F.col("lanes") > 1).alias("crowded")
    return map_batches(candidates, extract_pieces, schema).select(
        "key", "copies", "start", "data", salted_key, is_skewed
    )


def _search_shards(pieces: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return runs of repeated windows, plus runs with `data` from skewed anchors that need another pass."""

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for shard in _group_into_shards(batches, search.shard_bytes):
            yield from _search_shard(shard, search.window)

    partitioned = pieces.repartition("lane").sortWithinPartitions("lane")
    return map_batches(
        partitioned,
        search_partition,
        "key binary, start bigint, end bigint, data binary",
    )


def _group_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Rebatch pieces into shards without splitting a lane. The input must be sorted by lane."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        lanes = batch["lane"].to_numpy()
        bounds = np.concatenate(
            [[0], np.flatnonzero(lanes[1:] != lanes[:-1]) + 1, [len(batch)]]
        )
        sizes = np.diff(RaggedArray.from_binary(batch["data"]).bounds[bounds])
        *complete, last = [
            batch[bounds[low] : bounds[high]]
            for low, high in split_by_cost(sizes, shard_bytes)
        ]
        yield from complete
        pending = [last]
    yield from pending


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Find a shard's repeated windows by sorting its suffixes so that equal windows are adjacent.

    A piece from a duplicated text is indexed only twice, which is enough to detect the repeat.
    """
    piece_indices = np.concatenate(
        [np.arange(len(shard)), np.flatnonzero(shard["copies"].to_numpy() > 1)]
    )
    pieces = RaggedArray.from_binary(shard["data"].take(piece_indices))
    suffixes = SuffixArray(pieces.values, window)
    order = suffixes.sort(
        concat_ranges(pieces.bounds[:-1], pieces.lengths - window + 1)
    )
    is_group_start = np.concatenate(
        [[True], suffixes.common_prefixes(order) < window, [True]]
    )

    def build_runs(positions: np.ndarray, with_data: bool) -> Columns:
        positions = np.sort(positions[positions < pieces.bounds[len(shard)]])
        rows = np.searchsorted(pieces.bounds, positions, "right") - 1
        is_run_start = np.diff(positions + rows, prepend=-2) > 1
        rows = rows[is_run_start]
        starts = positions[is_run_start]
        ends = positions[np.roll(is_run_start, -1)] + window
        data = [
            pieces.values[start:end].tobytes() if with_data else None
            for start, end in zip(starts, ends, strict=True)
        ]
        offsets = shard["start"].to_numpy()[rows] - pieces.bounds[rows]
        return shard["key"].take(rows), starts + offsets, ends + offsets, data

    yield build_runs(
        order[~(is_group_start[:-1] & is_group_start[1:])], with_data=False
    )
    if shard["crowded"].true_count:
        distinct_starts = np.minimum.reduceat(
            order, np.flatnonzero(is_group_start[:-1])
        )
        is_skewed = np.repeat(
            shard["crowded"].to_numpy(zero_copy_only=False)[piece_indices],
            pieces.lengths,
        )
        yield build_runs(distinct_starts[is_skewed[distinct_starts]], with_data=True)


def _merge_spans(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into `spans` per `key`.

    Starts and ends are sorted independently; there is a gap wherever an end precedes the next start.
    """
    starts, ends = F.col("start"), F.col("end")
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    grouped = runs.groupBy("key").agg(
        *[F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end")]
    )
    return grouped.select(
        "key", F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE).alias("spans")
    )


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, "data"):
        kept_bytes = []
        for data, spans in zip(
            batch["data"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            bounds = [
                0,
                *(bound for span in spans for bound in (span["start"], span["end"])),
                len(data),
            ]
            kept_bytes.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        yield batch["doc_id"], pc.binary_length(batch["data"]), batch[
            "spans"
        ], kept_bytes
