"""Tests that word-level tokenization matches full-text tokenization and that token files round-trip losslessly."""

from __future__ import annotations

import json
import random
import zlib
from dataclasses import replace
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer, normalizers

from tests import support
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_skewed_documents,
)
from tests.support import assert_same_rows, read_table, collect_tuples
from tillroll.llm import rans
from tillroll.llm.token_files import (
    MANIFEST,
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from tillroll.llm.tokens import DocumentTokenizer, CachingEncoder, tokenizer_file

FRAGMENTS = [*" \n\t\r.,'aZé7!́\u0085     　\x1cΣİ😀", "'s", "  ", "<|endoftext|>"]


@cache
def plain(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_reference_ids(
    text: str | None, name: str = "word_bpe_49k.json", end_id: int = 1
) -> bytes:
    return np.array(
        [*plain(name).encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


def assert_encoding_matches(
    tokenizer: Tokenizer, *batches: list[str], **options: int
) -> CachingEncoder:
    encoder = CachingEncoder(tokenizer, np.dtype("<u2"), **options)
    for texts in batches:
        actual = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    return encoder


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(tokenizer_file("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    rng = random.Random(1)
    output_dir = tmp_path_factory.mktemp("tokens")
    rows = [
        (n * 7919 % 200, generate_text(rng, rng.choice([3, 50, 700])))
        for n in range(200)
    ] + make_edge_case_rows(-20)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), str(output_dir), tokenizer, frame_tokens=5000
        )
    return rows, output_dir


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_word_level_encoding_matches_full_text_encoding(name, texts):
    assert assert_encoding_matches(plain(name), texts, texts[::-1]).by_words


def test_word_cache_resets_when_full():
    batches = [[generate_text(random.Random(n % 3), 20)] for n in range(6)]
    assert_encoding_matches(plain("byte_bpe_50k.json"), *batches, remembered_words=30)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    assert not assert_encoding_matches(
        tokenizer, ["two words.", "", "and three more"]
    ).by_words


@pytest.mark.parametrize(
    "n_ids", [1, 31, 33, rans.BLOCK_TOKENS, 3 * rans.BLOCK_TOKENS + 5]
)
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_rans_coder_round_trip(n_ids, alphabet):
    ids = np.random.default_rng(n_ids).zipf(1.2, n_ids) % alphabet
    coder = rans.RansCoder(rans.scale_counts(np.bincount(ids)))
    assert np.array_equal(coder.decode(coder.encode(ids), n_ids), ids)


def test_blocks_compress_near_entropy_decode_independently_and_detect_corruption():
    ids = np.random.default_rng(2).zipf(1.3, 8 * rans.BLOCK_TOKENS) % 5000
    counts = np.bincount(ids)
    coder = rans.RansCoder(rans.scale_counts(counts))
    blocks = coder.encode(ids)
    assert (
        8 * (blocks.words.values.nbytes + blocks.states.nbytes)
        < 1.02 * -np.log2(counts[ids] / len(ids)).sum()
    )

    sixth_block = rans.EncodedBlocks(
        blocks.states[[5]], blocks.words.take(np.array([5])), blocks.checksums[[5]]
    )
    assert np.array_equal(
        coder.decode(sixth_block, rans.BLOCK_TOKENS), ids.reshape(8, -1)[5]
    )

    corrupted_words = blocks.words.values.copy()
    corrupted_words[blocks.words.bounds[3] + 9] ^= 1
    with pytest.raises(rans.CorruptBlockError, match="block 3"):
        coder.decode(
            replace(blocks, words=replace(blocks.words, values=corrupted_words)),
            len(ids),
        )


def test_rows_round_trip_in_order_with_contiguous_offsets(spark, written):
    rows, output_dir = written
    actual = collect_tuples(read_token_files(spark, str(output_dir)).orderBy("start"))
    assert_same_rows(
        [(row[0], row[3]) for row in actual],
        [(doc_id, encode_reference_ids(text)) for doc_id, text in rows],
    )
    assert [row[1] for row in actual] == [0, *accumulate(row[2] for row in actual)][:-1]
    assert [row[0] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]

    files = sorted(output_dir.glob("frames/*.parquet"))
    stored_ids = [
        doc_id
        for file in files
        for frame in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in frame
    ]
    assert len(files) > 1 and stored_ids == [row[0] for row in actual]


def test_read_filters_by_doc_id_range(spark, written):
    full_df = read_token_files(spark, str(written[1]))
    assert_same_rows(
        read_token_files(spark, str(written[1]), (-19, 42)),
        full_df.where("doc_id BETWEEN -19 AND 42"),
    )


def test_write_fails_if_output_exists(spark, tokenizer, written):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, [(1, "text")]), str(written[1]), tokenizer)


def test_read_fails_on_corrupt_file(spark, tokenizer, tmp_path):
    write_token_files(
        documents(spark, [(1, generate_text(random.Random(3), 500))]),
        str(tmp_path / "sound"),
        tokenizer,
    )
    frames = pq.read_table(tmp_path / "sound" / "frames")
    # Reverse the encoded words to simulate corruption.
    reversed_words = pa.array([words[::-1] for words in frames["words"].to_pylist()])
    (tmp_path / "frames").mkdir()
    pq.write_table(
        frames.drop("words").append_column("words", reversed_words),
        tmp_path / "frames" / "0.parquet",
    )
    (tmp_path / "manifest.json").write_text(
        (tmp_path / "sound" / "manifest.json").read_text()
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_skewed_key_is_split_across_shards(spark, tokenizer, tmp_path):
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_skewed_documents(spark, 6000, None), str(tmp_path), tokenizer
        )
    shard_tokens = json.loads((tmp_path / MANIFEST).read_text())["shard_tokens"]
    tokens_per_doc = len(encode_reference_ids("a short text")) // 4
    assert max(shard_tokens) < sum(shard_tokens) / 4
    sorted_ids = [None] * 2000 + [doc_id for doc_id in range(6000) if doc_id % 3]
    actual_df = read_token_files(spark, str(tmp_path)).select("start", "doc_id")
    assert_same_rows(
        actual_df,
        [(index * tokens_per_doc, doc_id) for index, doc_id in enumerate(sorted_ids)],
    )


def test_empty_table_round_trip(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_corpus_round_trip(spark, small):
    encoded_docs = sorted(
        (row["doc_id"], encode_reference_ids(row["text"]))
        for row in read_table(small, "documents")
    )
    starts = accumulate((len(encoded) // 4 for _, encoded in encoded_docs), initial=0)
    expected = [
        (doc_id, start, len(encoded) // 4, zlib.crc32(encoded))
        for (doc_id, encoded), start in zip(encoded_docs, starts)
    ]
    assert_same_rows(token_file_round_trip(spark, small), expected)
