"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm needs
no sorting, only the number of open sequences at each fill level. Documents are hash-partitioned into
streams of bounded length, and each stream is packed by one task. Only hot ids, which are frequent
enough to overload a task, are salted with their input partition id. The result does not depend on row
order, so a retried task produces the same pieces.

The algorithm keeps about one sequence open per level, so most documents find an exact fit. To avoid
padding these sequences at the end of a stream, the stream's last tokens are used to fill them.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus
from tillroll.llm.ragged import RaggedArray, lengths_to_bounds
from tillroll.llm.tasks import Batches, Columns, map_batches, slice_text_batches
from tillroll.llm.tokens import WORD_CACHE_SIZE, DocumentTokenizer, tokenizer_file
from tillroll.operators.skew import find_hot_keys

SEQUENCE_TOKENS = 1024
DOCUMENTS_PER_STREAM = 16_384

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_SEQUENCE_BITS = 32
_NEVER = 1 << 40


class Placement(NamedTuple):
    """The location of a piece: `length` tokens at `offset` in one `sequence` of a stream."""

    length: int
    sequence: int
    offset: int


class OpenSequencePool:
    """The partially filled sequences of one stream, indexed by fill level (token count).

    Attributes:
        room: Total remaining capacity of the open sequences, in tokens.
    """

    def __init__(self, capacity: int) -> None:
        self.room = 0
        self._capacity = capacity
        self._opened = 0
        self._at_level: list[list[int]] = [[] for _ in range(capacity)]
        # The change in the sum of squared counts when a sequence leaves or enters each level.
        # Empty and full sequences are not counted.
        self._leaving = np.full(capacity + 1, _NEVER)
        self._entering = np.ones(capacity + 1, np.int64)
        self._leaving[0] = self._entering[capacity] = 0

    def place(self, size: int) -> Placement:
        """Place a whole piece so as to minimize the sum of squares, breaking ties in favour of the fuller sequence."""
        max_level = self._capacity - size
        cost_deltas = self._leaving[max_level::-1] + self._entering[: size - 1 : -1]
        return self._add(max_level - int(cost_deltas.argmin()), size)

    def pour(self, size: int) -> Placement:
        """Place a piece in the fullest open sequence it fits, or split it to fill the emptiest if there is none."""
        levels = 1 + np.flatnonzero(self._leaving[1:] != _NEVER)
        level = int(
            levels[max(np.searchsorted(levels, self._capacity - size, "right") - 1, 0)]
        )
        return self._add(level, min(size, self._capacity - level))

    def _add(self, level: int, size: int) -> Placement:
        if level:
            sequence = self._at_level[level].pop()
            self._recount(level)
        else:
            sequence = self._opened
            self._opened += 1
            self.room += self._capacity
        self.room -= size
        if level + size < self._capacity:
            self._at_level[level + size].append(sequence)
            self._recount(level + size)
        return Placement(size, sequence, level)

    def _recount(self, level: int) -> None:
        count = len(self._at_level[level])
        self._leaving[level] = 1 - 2 * count if count else _NEVER
        self._entering[level] = 1 + 2 * count


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
    fill_up: bool = True,
) -> DataFrame:
    """Pack all document tokens into sequences of at most `capacity` tokens, returning one row per piece.

    A document that fits in a sequence is not split. A longer one fills whole sequences, and its remainder
    is packed like a short document. With `fill_up`, the last few documents of a stream are split to fill
    its open sequences, so that each stream wastes less than one sequence.

    A piece covers `length` of the `doc_tokens` tokens of `doc_id`, beginning at `start`, and is located at
    `offset` in `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers. A null or empty text
    yields only the end token. Every row is packed, including duplicates and rows with a null `doc_id`.
    Empty input returns no pieces. Other columns are ignored.
    """
    n_streams = max(1, -(-documents.count() // documents_per_stream))
    id_type = tokenizer.id_type

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        pool = OpenSequencePool(capacity)
        # Each document leaves at most one sequence open, which bounds the required lookahead.
        for batch, ids, remaining_tokens in _iter_with_lookahead(
            batches, id_type, documents_per_stream * capacity
        ):
            placements = []
            for row_index, doc_tokens in enumerate(ids.lengths.tolist()):
                start = 0
                while start < doc_tokens:
                    place_piece = (
                        pool.pour
                        if fill_up and remaining_tokens <= pool.room
                        else pool.place
                    )
                    piece = place_piece(min(doc_tokens - start, capacity))
                    placements.append((row_index, start, *piece))
                    start = start + piece.length
                    remaining_tokens = remaining_tokens - piece.length
            row_indices, starts, lengths, sequence_ids, offsets = np.array(placements).T
            sequence_ids += batch["stream"][0].as_py() << _SEQUENCE_BITS
            pieces = RaggedArray(
                ids.values.astype("<u4"), lengths_to_bounds(lengths)
            ).to_binary()
            yield batch["doc_id"].take(
                row_indices
            ), starts, lengths, pieces, ids.lengths[row_indices], sequence_ids, offsets

    hot_keys = find_hot_keys(documents.select(F.col("doc_id").cast("long")), ["doc_id"])
    keyed_docs = _with_shuffle_key(tokenizer.tokenize(documents), hot_keys)
    keyed_docs = keyed_docs.withColumn(
        "stream", F.pmod("turn", F.lit(n_streams)).cast("int")
    )
    streams = keyed_docs.repartitionById(n_streams, "stream").sortWithinPartitions(
        "turn", "doc_id"
    )
    return map_batches(streams, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into sequences with `sequence_id`, `n_tokens`, piece `offsets` and padded `ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_pad_tokens = padded_length(F.col("n_tokens"), capacity) - F.col("n_tokens")
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_pad_tokens.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


def padded_length(n_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return the length of a sequence after padding."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def pack_training_pieces(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Pack documents with the byte-level tokenizer and add a checksum of each piece's `ids` (the last column)."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = DocumentTokenizer(path, end_id=0, remembered_words=remembered_words)
    return pack_documents(documents, tokenizer).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each piece's position and checksum."""
    return pack_training_pieces(Corpus(spark, data_dir).documents, tokenizer_dir).drop(
        "ids"
    )


def _with_shuffle_key(tokenized: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Add the shuffle key `turn`, which determines a row's stream and sort position. Hot keys are salted."""
    if hot_keys is None:
        return tokenized.withColumn("turn", F.xxhash64("doc_id", "ids"))
    flagged = tokenized.join(
        hot_keys, F.xxhash64("doc_id") == F.col("_key_hash"), "left"
    )
    salt = F.when(F.isnotnull("_key_hash"), F.spark_partition_id())
    return flagged.select(
        "doc_id", "ids", F.xxhash64("doc_id", "ids", salt).alias("turn")
    )


def _iter_with_lookahead(
    batches: Batches, id_type: np.dtype, lookahead: int
) -> Iterator[tuple[pa.RecordBatch, RaggedArray, float]]:
    """Yield each slice, its ids and the tokens remaining from its start (infinity if the end is beyond `lookahead`)."""
    buffer: deque[tuple[pa.RecordBatch, RaggedArray]] = deque()
    buffered_tokens = 0
    for batch in slice_text_batches(batches, "ids"):
        buffer.append((batch, RaggedArray.from_binary(batch["ids"], id_type)))
        buffered_tokens += len(buffer[-1][1].values)
        while buffered_tokens - len(buffer[0][1].values) > lookahead:
            buffered_tokens -= len(buffer[0][1].values)
            yield *buffer.popleft(), math.inf
    for batch, ids in buffer:
        yield batch, ids, buffered_tokens
        buffered_tokens -= len(ids.values)
