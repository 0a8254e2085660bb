"""Passage-level deduplication: remove passages that already appear in an earlier document.

**Paragraphs** are matched by MinHash LSH, with banding tuned for recall. Candidate pairs are verified by
exact Jaccard similarity and clustered into connected components. A component's paragraphs are kept in
its first document and removed from all later ones.

**Passages inside or across paragraphs** are missed by that approach: two 200-word paragraphs that share
60 words still have low similarity. So every sliding window of words also gets a single-value MinHash.
Adjacent windows usually share it and are grouped into one *run*, about one row per 18 words. Colliding
runs are compared as a whole, and only those that differ are expanded to compare their windows.

Paragraphs, runs and windows are all identified by a 64-bit hash of their words. Texts are shuffled only
for documents that have spans to compare or remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus
from tillroll.llm.minhash import SHINGLE_WORDS, SIMILARITY, LshBanding, jaccard
from tillroll.llm.ragged import concat_ranges, build_struct_lists
from tillroll.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from tillroll.llm.tiles import (
    BLOCK_WEIGHT,
    min_connected_nodes,
    find_bucket_components,
    map_tiles,
)
from tillroll.llm.words import Words, mix64
from tillroll.operators.sieve import BloomFilter
from tillroll.operators.skew import (
    AddTotals,
    skew_join,
    apply_per_key,
    with_group_totals,
)
from tillroll.scratch import materialize, materialize_with_cleanup

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MAX_RANK = (1 << 63) - 1


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for duplicate passage detection.

    Attributes:
        min_words: Minimum length, in words, of a passage or paragraph to remove.
        threshold: Minimum Jaccard similarity of shingles for two paragraphs to count as duplicates.
        max_miss: Maximum false negative rate: the probability that a pair at the threshold collides in no band.
        block_weight: Size of the blocks that make up each tile. Does not affect results.
    """

    min_words: int = 50
    threshold: float = SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    max_miss: float = 1e-3
    max_values: int = 64
    block_weight: int = BLOCK_WEIGHT

    @cached_property
    def banding(self) -> LshBanding:
        """The LSH banding used to find candidate paragraph pairs."""
        return LshBanding.tuned(self.threshold, self.max_miss, self.max_values)


DEFAULT_SEARCH = PassageSearchConfig()


class _Passages:
    """Candidate spans in a batch of texts. Each span array has two rows: start and end word offsets."""

    def __init__(self, texts: pa.Array, search: PassageSearchConfig) -> None:
        self.words = Words(texts)
        self._size = search.min_words

    @cached_property
    def paragraphs(self) -> np.ndarray:
        lines = np.stack([self.words.line_bounds[:-1], self.words.line_bounds[1:]])
        return lines[:, lines[1] - lines[0] >= self._size]

    @cached_property
    def windows(self) -> np.ndarray:
        starts = concat_ranges(
            self.words.bounds[:-1],
            np.maximum(np.diff(self.words.bounds) - self._size + 1, 0),
        )
        return np.stack([starts, starts + self._size])

    @cached_property
    def minima(self) -> np.ndarray:
        """The MinHash of the window starting at each word, using shingles one third of the window length."""
        covered = max(self._size // 3, 1)
        starts = np.arange(max(self.words.bounds[-1] - covered + 1, 0))
        minhashes = self.words.hash_spans(starts, starts + covered)
        n_shingles = 1
        while step := min(n_shingles, self._size - covered):
            minhashes = np.minimum(minhashes[:-step], minhashes[step:])
            n_shingles = n_shingles + step
            covered = covered + step
        return minhashes

    @cached_property
    def runs(self) -> np.ndarray:
        starts, ends = self.windows
        minhashes = self.minima[starts]
        rows = self.words.text_of(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (minhashes[1:] != minhashes[:-1]) | (rows[1:] != rows[:-1])
        return np.stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])

    def listed(self, spans: np.ndarray, hash_lists: pa.ListArray) -> np.ndarray:
        """Return the spans whose hash appears in the hash list for their text."""
        salts = mix64(np.arange(len(hash_lists))).view(np.int64)
        target_hashes = hash_lists.flatten().to_numpy() ^ np.repeat(
            salts, hash_lists.value_lengths().fill_null(0)
        )
        span_hashes = (
            self.words.hash_spans(*spans) ^ salts[self.words.text_of(spans[0])]
        )
        return spans[:, np.flatnonzero(pc.is_in(span_hashes, pa.array(target_hashes)))]


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, removed `spans` and `removed_words` count.

    A word is removed if it is in a sequence of `min_words` words that also appears in a document with a lower
    id, or in a line at least that long whose connected component includes a line from such a document. Words
    are split on whitespace and compared in lowercase. Spans are end-exclusive code point ranges in the original
    text. The text remaining on either side of a removed span is joined with a newline.

    Texts with nothing to remove, including nulls, are unchanged. Repeats within one document are kept. Rows that
    share an id count as one document, and rows with a null id count as the last one. Other columns are ignored,
    and empty input produces no rows. Each text is loaded in full, using about 50 times its size in memory.
    """
    spark = documents.sparkSession
    doc_id = F.col("doc_id").cast("long")
    texts = documents.select(
        doc_id, F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("rank"), "text"
    )

    def find_repeats() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, search))
        paragraphs = materialize_with_cleanup(
            spark, lambda: _find_repeated_paragraphs(sketches, texts, search)
        )
        return _collect_span_hashes(
            paragraphs.union(_find_repeated_windows(sketches, texts, search))
        )

    def remove_repeats(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield batch["doc_id"], *_remove_listed_passages(
                batch["text"], batch["hashes"], search
            )

    repeats = materialize_with_cleanup(spark, find_repeats)
    bloom_filter = BloomFilter(repeats, F.col("rank"))
    candidates = bloom_filter.passed(texts, F.col("rank")).join(repeats, "rank", "left")
    unchanged = bloom_filter.stopped(texts, F.col("rank")).select(
        "doc_id", "text", F.array().cast(_SPANS_TYPE), F.lit(0)
    )
    schema = f"doc_id bigint, text string, spans {_SPANS_TYPE}, removed_words bigint"
    return map_batches(candidates, remove_repeats, schema).union(unchanged)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and list the removed spans."""
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return remove_repeated_passages(Corpus(spark, data_dir).documents).select(
        "doc_id",
        F.size("spans").cast("long").alias("n_spans"),
        "removed_words",
        F.array_join(spans, ",").alias("spans"),
        "text",
    )


def _compute_sketches(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Compute each document's `paragraphs` with MinHash signatures and its `runs` of windows in a single pass."""
    banding = search.banding

    def sketch_batch(batch_texts: pa.Array) -> Columns:
        passages = _Passages(batch_texts, search)
        words = passages.words
        paragraphs = passages.paragraphs
        runs = passages.runs
        shingles = words.shingles(search.shingle_words, *paragraphs)

        def group_by_text(spans: np.ndarray, **fields: np.ndarray) -> pa.Array:
            return build_struct_lists(
                words.text_of(spans[0]),
                len(batch_texts),
                hash=words.hash_spans(*spans),
                **fields,
            )

        signatures = banding.to_cells(banding.sign(shingles))
        return (
            group_by_text(
                paragraphs, n_shingles=shingles.lengths, signature=signatures
            ),
            group_by_text(runs, minimum=passages.minima[runs[0]]),
        )

    return map_texts(
        texts.select("rank", "text"),
        sketch_batch,
        "paragraphs array<struct<hash: bigint, n_shingles: bigint, signature: binary>>, "
        "runs array<struct<hash: bigint, minimum: bigint>>",
    )


def _find_repeated_paragraphs(
    sketches: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the `rank` and hash of each paragraph that occurs after the first document of its connected component."""
    paragraphs = sketches.select("rank", F.inline("paragraphs")).withColumnRenamed(
        "hash", "node"
    )
    nodes = paragraphs.groupBy("node", "n_shingles", "signature").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    nodes = materialize(nodes)
    ranks = nodes.select("node", "first", "last")

    def extract_paragraphs(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            passages, batch_texts = (
                _Passages(batch["text"], search),
                batch["text"].to_pylist(),
            )
            spans = passages.listed(passages.paragraphs, batch["hashes"])
            words = passages.words
            locations = zip(
                words.text_of(spans[0]), *words.code_points(*spans), strict=True
            )
            yield words.hash_spans(*spans), [
                batch_texts[row][start:end] for row, start, end in locations
            ]

    def verify_pairs(tiles: pa.RecordBatch, pairs: np.ndarray) -> Columns:
        shingles = Words(tiles["text"]).shingles(search.shingle_words)
        node_ids = tiles["node"].to_numpy()
        pairs = search.banding.colliding(search.banding.sign(shingles), pairs)
        return node_ids, min_connected_nodes(
            node_ids, pairs[:, jaccard(shingles, pairs) >= search.threshold]
        )

    def link_duplicates(tile_members: DataFrame) -> DataFrame:
        tile_members = materialize(tile_members)
        candidates = ranks.join(tile_members.select("node").distinct(), "node").select(
            "first", "node"
        )
        node_texts = map_batches(
            _join_span_hashes(texts, candidates),
            extract_paragraphs,
            "node bigint, text string",
        ).dropDuplicates(["node"])
        return map_tiles(
            tile_members.join(node_texts, "node"),
            verify_pairs,
            "node bigint, root bigint",
        )

    members = nodes.select(
        "node",
        "n_shingles",
        F.explode(search.banding.buckets(F.col("signature"))).alias("bucket"),
    )
    components = find_bucket_components(members, link_duplicates, search.block_weight)
    clustered = with_group_totals(
        ranks.join(components, "node"), ["component"], origin=F.min("first")
    )
    origins = ranks.join(clustered.select("node", "origin"), "node", "left").withColumn(
        "origin", F.coalesce("origin", "first")
    )
    origins = origins.where(F.col("origin") < F.col("last")).select("node", "origin")
    repeats = skew_join(paragraphs.select("rank", "node"), origins, "node").where(
        F.col("rank") > F.col("origin")
    )
    return repeats.select("rank", "node")


def _find_repeated_windows(
    sketches: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return the `rank` and `hash` of runs and windows that together cover every window seen in an earlier document.

    Equal windows have equal MinHash values, so a repeated window is either in a fully duplicated run or in
    the first occurrence of a run that collides with the first occurrence of another.
    """
    rank = F.col("rank")

    def compare_runs(df: DataFrame, add_totals: AddTotals) -> DataFrame:
        df = add_totals(df, ["minimum"], first=F.min(rank), last=F.max(rank)).where(
            F.col("first") < F.col("last")
        )
        df = add_totals(df, ["minimum", "hash"], origin=F.min(rank))
        df = add_totals(df, ["minimum"], last_origin=F.max("origin")).withColumn(
            "is_copy", rank > F.col("origin")
        )
        return df.where(
            F.col("is_copy") | (F.col("first") < F.col("last_origin"))
        ).select("rank", "hash", "is_copy")

    def expand_runs(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            passages = _Passages(batch["text"], search)
            spans = passages.listed(passages.runs, batch["hashes"])
            windows = passages.words.shingles(search.min_words, *spans)
            yield batch["rank"].take(
                passages.words.text_of(spans[0])[windows.owners]
            ), windows.values

    def find_duplicate_windows(df: DataFrame, add_totals: AddTotals) -> DataFrame:
        return (
            add_totals(df, ["hash"], origin=F.min(rank))
            .where(rank > F.col("origin"))
            .select("rank", "hash")
        )

    runs = materialize(
        apply_per_key(
            sketches.select("rank", F.inline("runs")), ["minimum"], compare_runs
        )
    )
    duplicate_runs, candidate_runs = (
        runs.where(F.col("is_copy") == is_copy).select("rank", "hash")
        for is_copy in (True, False)
    )
    windows = materialize(
        map_batches(
            _join_span_hashes(texts, candidate_runs),
            expand_runs,
            "rank bigint, hash bigint",
        )
    )
    return duplicate_runs.union(
        apply_per_key(windows, ["hash"], find_duplicate_windows)
    )


def _collect_span_hashes(spans: DataFrame) -> DataFrame:
    """Aggregate (rank, hash) rows into one `hashes` array per document, bounded in size by the document's length."""
    return (
        spans.toDF("rank", "hash")
        .groupBy("rank")
        .agg(F.collect_set("hash").alias("hashes"))
    )


def _join_span_hashes(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each text to its span `hashes`, dropping texts with no spans."""
    hash_lists = materialize(_collect_span_hashes(spans))
    return (
        BloomFilter(hash_lists, F.col("rank"))
        .passed(texts, F.col("rank"))
        .join(hash_lists, "rank")
    )


def _remove_listed_passages(
    texts: pa.Array, hash_lists: pa.ListArray, search: PassageSearchConfig
) -> Columns:
    """Remove the spans in `hash_lists` and return the cleaned texts, merged spans and removed word counts."""
    passages = _Passages(texts, search)
    starts, ends = passages.listed(
        np.hstack([passages.paragraphs, passages.runs, passages.windows]), hash_lists
    )
    starts, ends = np.sort(starts), np.sort(ends)
    rows = passages.words.text_of(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    char_starts, char_ends = passages.words.code_points(starts, ends)
    spans = build_struct_lists(rows, len(texts), start=char_starts, end=char_ends)
    cleaned_texts = [
        _remove_spans(text, text_spans)
        for text, text_spans in zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    ]
    return (
        cleaned_texts,
        spans,
        np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
    )


def _remove_spans(text: str | None, spans: list[dict[str, int]]) -> str | None:
    if not spans:
        return text
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["end"])),
        len(text),
    ]
    parts = (
        text[start:end].strip(" \t\n\v\f\r")
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return "\n".join(filter(None, parts))
