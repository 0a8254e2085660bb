"""Tests that sequence packing follows the sum-of-squares heuristic, preserves all tokens and needs little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_skewed_documents,
)
from tests.llm.test_token_files import encode_reference_ids
from tests.support import (
    assert_same_rows,
    read_table,
    records,
    settings,
    collect_tuples,
)
from tillroll.llm.packing import (
    OpenSequencePool,
    assemble_sequences,
    pack_documents,
    packing_layout,
)
from tillroll.llm.tokens import DocumentTokenizer, tokenizer_file

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE), end_id=0)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, rng.randrange(30)) for _ in range(400)),
            ]
        )
    )


def assert_contiguous(
    chunks: list[dict], group_col: str, offset_col: str
) -> dict[int, int]:
    """Assert that each group's chunks are contiguous from offset 0, and return the total length per group."""
    spans = defaultdict(list)
    for chunk in chunks:
        spans[chunk[group_col]].append((chunk[offset_col], chunk["length"]))
    for group_spans in map(sorted, spans.values()):
        assert [start for start, _ in group_spans] == [
            0,
            *accumulate(length for _, length in group_spans),
        ][:-1]
    return {
        key: sum(length for _, length in group_spans)
        for key, group_spans in spans.items()
    }


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(2)
    pool = OpenSequencePool(20)
    fill_levels = Counter()

    def compute_placement_cost(sequence: int, size: int) -> int:
        counts = Counter((fill_levels + Counter({sequence: size})).values())
        return sum(count**2 for level, count in counts.items() if level < 20)

    for size in rng.choices(range(1, 21), k=300):
        min_cost = min(
            compute_placement_cost(sequence, size)
            for sequence in [*fill_levels, len(fill_levels)]
            if fill_levels[sequence] + size <= 20
        )
        placement = pool.place(size)
        assert (
            placement.offset == fill_levels[placement.sequence]
            and compute_placement_cost(placement.sequence, size) == min_cost
        )
        fill_levels[placement.sequence] += size
        assert pool.room == 20 * len(fill_levels) - fill_levels.total()


@pytest.mark.parametrize("fill_up", [True, False])
def test_assigns_each_token_to_exactly_one_chunk(spark, tokenizer, texts, fill_up):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        chunks = records(
            pack_documents(documents(spark, texts.items()), tokenizer, 64, 150, fill_up)
        )
    ids_by_doc = {
        doc_id: encode_reference_ids(text, BYTE_LEVEL_TOKENIZER_FILE, 0)
        for doc_id, text in texts.items()
    }
    assert assert_contiguous(chunks, "doc_id", "start") == {
        doc_id: len(id_bytes) // 4 for doc_id, id_bytes in ids_by_doc.items()
    }
    assert all(
        chunk["ids"]
        == ids_by_doc[chunk["doc_id"]][4 * chunk["start"] :][: 4 * chunk["length"]]
        for chunk in chunks
    )

    fill_levels = assert_contiguous(chunks, "sequence_id", "offset").values()
    assert max(fill_levels) == 64
    if fill_up:
        assert 64 * len(fill_levels) - sum(fill_levels) < 3 * 64
    else:
        assert all(
            chunk["length"] == min(chunk["doc_tokens"] - chunk["start"], 64)
            for chunk in chunks
        )


def test_output_is_independent_of_partitioning(spark, tokenizer, texts):
    docs_df = documents(
        spark, [*texts.items(), (3, "one"), (None, "no id"), (None, "no id")]
    )
    assert_same_rows(
        pack_documents(docs_df, tokenizer, 64, 150),
        pack_documents(docs_df.repartition(7), tokenizer, 64, 150),
    )


@pytest.mark.parametrize("repeated_id", [0, None])
def test_distributes_skewed_duplicate_rows_across_streams(
    spark, tokenizer, repeated_id
):
    chunks_df = pack_documents(
        make_skewed_documents(spark, 12_000, repeated_id), tokenizer, 64, 1500
    )
    stream_counts_df = (
        chunks_df.where(F.col("start") == 0)
        .groupBy(F.shiftright("sequence_id", 32))
        .count()
    )
    counts = [count for _, count in collect_tuples(stream_counts_df)]
    assert sum(counts) == 12_000 and max(counts) < 2 * 1500


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def serialize_ids(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    chunks = [
        (1, 2, 1, serialize_ids(7)),
        (1, 0, 2, serialize_ids(5, 6)),
        (2, 0, 4, serialize_ids(1, 2, 3, 4)),
    ]
    chunks_df = spark.createDataFrame(
        chunks, "sequence_id long, offset long, length long, ids binary"
    )
    assert sorted(
        collect_tuples(assemble_sequences(chunks_df, pad_id=300, capacity=6))
    ) == [
        (1, 3, [0, 2], serialize_ids(5, 6, 7, 300, 300, 300)),
        (2, 4, [0], serialize_ids(1, 2, 3, 4)),
    ]


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_packs_corpus_into_minimum_number_of_sequences(spark, small):
    chunks = records(packing_layout(spark, small))
    ids_by_doc = {
        row["doc_id"]: encode_reference_ids(row["text"], BYTE_LEVEL_TOKENIZER_FILE, 0)
        for row in read_table(small, "documents")
    }
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            ids_by_doc[chunk["doc_id"]][4 * chunk["start"] :][: 4 * chunk["length"]]
        )
    assert len(assert_contiguous(chunks, "sequence_id", "offset")) == -(
        -sum(map(len, ids_by_doc.values())) // (4 * 1024)
    )
