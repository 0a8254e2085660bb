"""Read and write a corpus as entropy-coded token ids, sorted by ascending `doc_id`.

    <location>/frames/part-*.parquet    one file per shard, in order; one row per frame
    <location>/manifest.json            the shared frequency table and per-shard token counts

A frame holds complete documents, about a million tokens in total, as blocks encoded by the `rans` coder.
Each block has a checkpoint and a checksum, so any task can decode a frame and its blocks can be decoded in
parallel. Parquet is only the container: it lets Spark commit the output of retried tasks exactly once on
any storage, and skip frames outside a `doc_id` range. The manifest is written last and marks the corpus
as complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import rans
from tillroll.llm.corpus import Corpus
from tillroll.llm.ragged import RaggedArray, lengths_to_bounds
from tillroll.llm.tasks import Batches, Columns, map_batches, slice_text_batches
from tillroll.llm.tokens import DocumentTokenizer, tokenizer_file
from tillroll.scratch import materialize, scratch_folder, scratch_scope
from tillroll.sources.folders import Folder

MANIFEST = "manifest.json"
FRAME_TOKENS = 1 << 20

_FORMAT = {
    "version": 1,
    "lanes": rans.LANES,
    "block_tokens": rans.BLOCK_TOKENS,
    "scale_bits": rans.SCALE_BITS,
}
_FRAMES_SCHEMA = (
    "shard int, start_in_shard bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, "
    "block_states binary, block_offsets array<bigint>, block_crc32 array<bigint>, words binary"
)
# Frames are large rows that are already compressed. Small row groups limit reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer: DocumentTokenizer,
    frame_tokens: int = FRAME_TOKENS,
) -> None:
    """Tokenize each `text` without truncation and write the token ids to a new folder at `location`.

    Null or empty text is written as just the end token. All rows are written, including duplicates. Rows
    with a null `doc_id` sort first, and ties are broken by a hash of the token ids. Empty input produces a
    corpus with no frames. Other columns are ignored.
    """
    spark = documents.sparkSession
    id_type = tokenizer.id_type
    with scratch_scope():
        tokenized = materialize(tokenizer.tokenize(documents), compression="zstd")
        frequencies = rans.scale_counts(_count_ids(tokenized, tokenizer.n_ids, id_type))

        def encode(batches: Batches) -> Iterator[Columns]:
            coder, start = rans.RansCoder(frequencies), 0
            for batch in slice_text_batches(
                batches, "ids", frame_tokens * id_type.itemsize
            ):
                ids = RaggedArray.from_binary(batch["ids"], id_type)
                doc_ids = batch["doc_id"].to_pylist()
                blocks = coder.encode(ids.values)
                metadata = (
                    batch["shard"][0].as_py(),
                    start,
                    doc_ids[0],
                    doc_ids[-1],
                    doc_ids,
                    ids.lengths,
                )
                payload = (
                    blocks.states.tobytes(),
                    blocks.words.bounds,
                    blocks.checksums,
                    blocks.words.values.tobytes(),
                )
                yield [[value] for value in (*metadata, *payload)]
                start += len(ids.values)

        sort_keys = ["doc_id", F.xxhash64("ids")]
        # Add the source partition id to the range key so that duplicate rows can be split across shards.
        shards = tokenized.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange(*sort_keys, "origin")
        shards = shards.drop("origin").sortWithinPartitions(*sort_keys)
        frames = map_batches(
            shards.withColumn("shard", F.spark_partition_id()), encode, _FRAMES_SCHEMA
        )
        frames.write.options(**_PARQUET_OPTIONS).parquet(f"{location}/frames")

    sizes = _read_frames(spark, location).select(
        "shard", F.explode("doc_tokens").alias("tokens")
    )
    sizes = dict(sizes.groupBy("shard").sum("tokens").collect())
    shard_tokens = [sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)]
    manifest = {
        "format": _FORMAT,
        "shard_tokens": shard_tokens,
        "frequencies": frequencies.tolist(),
    }
    Folder(spark, location).publish_text(MANIFEST, json.dumps(manifest))


def read_token_files(
    spark: SparkSession, location: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the documents of a tokenized corpus, optionally filtered to the inclusive `doc_id_range`.

    Each row has `doc_id`, `start` (its token offset in the corpus), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    manifest = json.loads(Folder(spark, location).read_text(MANIFEST))
    if manifest["format"] != _FORMAT:
        raise ValueError(f"{location} has the unknown format {manifest['format']}")
    frequencies = np.array(manifest["frequencies"])
    shard_starts = lengths_to_bounds(np.array(manifest["shard_tokens"]))

    def decode(batches: Batches) -> Iterator[Columns]:
        coder = rans.RansCoder(frequencies)
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            lengths = frame["doc_tokens"].values.to_numpy()
            ids = RaggedArray(
                coder.decode(_frame_to_blocks(frame), int(lengths.sum())),
                lengths_to_bounds(lengths),
            )
            start = (
                shard_starts[frame["shard"].as_py()] + frame["start_in_shard"].as_py()
            )
            yield frame["doc_ids"].values, start + ids.bounds[
                :-1
            ], lengths, ids.to_binary()

    frames = _read_frames(spark, location)
    if doc_id_range:
        first_doc_id = F.col("first_doc_id")
        frames = frames.where(
            (F.col("last_doc_id") >= doc_id_range[0])
            & (first_doc_id.isNull() | (first_doc_id <= doc_id_range[1]))
        )
    documents = map_batches(
        frames, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
    return (
        documents.where(F.col("doc_id").between(*doc_id_range))
        if doc_id_range
        else documents
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's offset, token count and checksum."""
    location = scratch_folder(spark)
    tokenizer = DocumentTokenizer(
        tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    write_token_files(Corpus(spark, data_dir).documents, location, tokenizer)
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _count_ids(tokenized: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task pre-aggregates to one count per id."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_text_batches(batches, "ids"):
            counts += np.bincount(
                RaggedArray.from_binary(batch["ids"], id_type).values,
                minlength=vocab_size,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(tokenized.select("ids"), count_partition, "id int, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _read_frames(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_FRAMES_SCHEMA).parquet(f"{location}/frames")


def _frame_to_blocks(frame: pa.StructScalar) -> rans.EncodedBlocks:
    return rans.EncodedBlocks(
        np.frombuffer(frame["block_states"].as_buffer(), "<i8").reshape(-1, rans.LANES),
        RaggedArray(
            np.frombuffer(frame["words"].as_buffer(), "<u4"),
            frame["block_offsets"].values.to_numpy(),
        ),
        frame["block_crc32"].values.to_numpy(),
    )
