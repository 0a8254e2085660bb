"""Tests for suffix arrays against naive sorting, and for repeated byte removal against brute-force window counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.llm.made_up import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, read_table, collect_tuples
from tillroll.llm import repeated_bytes
from tillroll.llm.repeated_bytes import (
    RepeatSearchConfig,
    document_repeats,
    remove_repeated_bytes,
)
from tillroll.llm.suffix_array import SuffixArray


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=80).map(bytes),
    st.integers(1, 12),
    st.randoms(),
)
def test_sorts_any_suffix_subset_and_computes_common_prefix_lengths(data, depth, rng):
    sample_fraction = rng.choice([0.2, 0.7, 1])
    starts = [
        start
        for start in range(len(data) - depth + 1)
        if rng.random() < sample_fraction
    ]
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), depth)
    order = suffix_array.sort(np.array(starts, np.int64))
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == starts and prefixes == sorted(prefixes)
    assert suffix_array.common_prefixes(order).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_only_suffixes_smaller_than_their_successors_are_sorted_directly():
    data = b"mississippi!"
    with patch.object(
        SuffixArray,
        "_sort_directly",
        autospec=True,
        side_effect=SuffixArray._sort_directly,
    ) as direct_sort_spy:
        order = SuffixArray(np.frombuffer(data + b"#" * 12, np.uint8), 12).sort(
            np.arange(12)
        )
    assert direct_sort_spy.call_args.args[1].tolist() == [1, 4, 7, 11]
    assert order.tolist() == [11, 10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]


def test_matches_hand_computed_spans(spark):
    rows = [(1, "abcdefXY"), (2, "..cdef.."), (3, "ababab!"), (4, "XYz"), (5, "z..c")]
    assert_same_rows(
        remove_repeated_bytes(documents(spark, rows), RepeatSearchConfig(window=4)),
        [
            (1, 8, [{"start": 2, "end": 6}], b"abXY"),
            (2, 8, [{"start": 2, "end": 6}], b"...."),
            (3, 7, [{"start": 0, "end": 6}], b"!"),
            (4, 3, [], b"XYz"),
            (5, 4, [], b"z..c"),
        ],
    )


def test_handles_edge_case_rows_and_passages_near_minimum_length(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows(100)
    for length in (399, 400, 401, 1500):
        passage = "".join(rng.choices("abcdefgh ", k=length))
        rows += [
            (length, f"{generate_text(rng, 90)}<{passage}>{generate_text(rng, 90)}"),
            (-length, f"[{passage}]"),
        ]
    halves = generate_text(rng, 50), generate_text(rng, 50)
    rows += [
        (1, "".join(halves)),
        (2, halves[0]),
        (3, halves[1]),
        (4, "é" * 250 + "è"),
        *[(5, generate_text(rng, 200))] * 2,
    ]
    assert_same_rows(
        remove_repeated_bytes(documents(spark, rows)), brute_force_repeats(rows, 400)
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(1, 50), (9, 40), (40, 300), (40, 1 << 18)]
)
def test_matches_brute_force_with_skewed_anchors(
    spark, without_broadcast, window, shard_bytes
):
    rng = random.Random(window)
    shared_passages = [
        "".join(rng.choices("ab\0é", k=rng.randint(5, 90))) for _ in range(8)
    ] + ["a" * 70, "ab" * 40]
    doc_fragments = [
        [
            rng.choice([*shared_passages, generate_text(rng, 3), generate_text(rng, 9)])
            for _ in range(4)
        ]
        for _ in range(120)
    ]
    rows = [(i % 100, "".join(fragments)) for i, fragments in enumerate(doc_fragments)]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        actual = collect_tuples(
            remove_repeated_bytes(
                documents(spark, rows), RepeatSearchConfig(window, shard_bytes)
            )
        )
    assert_same_rows(actual, brute_force_repeats(rows, window))


def test_frequent_passage_does_not_skew_shards(spark):
    rng = random.Random(2)
    config = RepeatSearchConfig(shard_bytes=20_000)
    passage = generate_text(rng, 100)
    rows = [
        (
            i,
            f"{generate_text(rng, 40)} {generate_text(rng, 100) if i % 3 else passage} {generate_text(rng, 40)}",
        )
        for i in range(900)
    ]
    max_shard_sizes = []
    original_search_shards = repeated_bytes._search_shards

    def spy_on_search_shards(chunks_df, config):
        max_shard_sizes.append(
            chunks_df.groupBy("lane")
            .agg(F.sum(F.length("data")).alias("n"))
            .agg(F.max("n"))
            .first()[0]
        )
        return original_search_shards(chunks_df, config)

    with patch.object(repeated_bytes, "_search_shards", spy_on_search_shards):
        assert_same_rows(
            remove_repeated_bytes(documents(spark, rows), config),
            brute_force_repeats(rows, 400),
        )
    assert (
        len(max_shard_sizes) > 1
        and max(filter(None, max_shard_sizes)) < 2 * config.shard_bytes
    )


def test_handles_million_word_document(spark):
    text = " ".join(map(str, range(1_000_000)))
    rows = [(1, text), (2, f"<{text[32_600:33_000]}>{text[-5000:]}")]
    actual = {
        row.doc_id: row
        for row in remove_repeated_bytes(documents(spark, rows)).collect()
    }
    assert actual[1].spans == [(32_600, 33_000), (len(text) - 5000, len(text))]
    assert (
        actual[1].kept.decode() == text[:32_600] + text[33_000:-5000]
        and actual[2].kept == b"<>"
    )


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_corpus_output_matches_brute_force(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 400)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(document_repeats(spark, small), expected)
