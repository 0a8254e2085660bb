"""Tests for the prefix trie against a dictionary-based reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import prefix_trie
from tillroll.llm.prefix_trie import (
    build_prefix_trie,
    number_turns,
    with_ending_digests,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "11",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_sorted_turns(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force_trie(conversations: dict[int, tuple]) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = conv_ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        n_words = len(node[-1][1].encode().split()) if node else 0
        saved_tokens[node] = (
            sum(saved_tokens[child] for child in child_nodes)
            + (len(conv_ids) - 1) * n_words
        )
        ending_ids = ",".join(
            str(member_id)
            for member_id in conv_ids
            if len(conversations[member_id]) == len(node)
        )
        parent_id = conv_ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                sha256(ending_ids),
            )
        )
    return rows


def test_matches_hand_computed_trie(spark):
    hello = ("user", "how are you")
    fine = ("assistant", "very well")
    bye = ("user", "bye")
    conversations = {
        10: [hello, fine],
        9: [hello, fine],
        3: [hello, bye, bye],
        7: [hello],
        5: [bye],
    }
    turns_df = documents(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id, turns in conversations.items()
            for i, turn in enumerate(turns)
        ],
        TURNS_SCHEMA,
    )
    trie = build_prefix_trie(turns_df, spark.createDataFrame([(4,)], "conv_id int"))
    assert_same_rows(
        with_ending_digests(trie),
        [
            (3, 0, None, 6, 2, 3, 11, sha256("4")),
            (3, 1, 3, 4, 2, 2, 11, sha256("7")),
            (9, 2, 3, 2, 0, 1, 2, sha256("9,10")),
            (3, 2, 3, 1, 1, 1, 0, sha256("")),
            (3, 3, 3, 1, 0, 1, 0, sha256("3")),
            (5, 1, 3, 1, 0, 1, 0, sha256("5")),
        ],
    )
    shared_turns_df = trie.nodes.where("n_convs > 1").join(
        number_turns(turns_df), ["conv_id", "depth"]
    )
    assert_same_rows(shared_turns_df.select("role", "text"), [hello, fine])


@pytest.mark.parametrize("fan_in", [2, 64])
def test_merges_forests_across_partition_boundaries(spark, without_broadcast, fan_in):
    rng = random.Random(fan_in)
    rows = [
        (
            conv_id * 997,
            turn,
            rng.choice(["user", "user", "user", None]),
            rng.choice(["a", "a", "b c", ""]),
        )
        for conv_id in range(-300, 300)
        for turn in range(rng.randint(1, 7))
    ]
    rows += [
        (10**6 + length, turn, "user", "again and again")
        for length in range(60)
        for turn in range(length)
    ]
    rng.shuffle(rows)
    with support.settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_tuples(
            with_ending_digests(
                build_prefix_trie(documents(spark, rows, TURNS_SCHEMA), fan_in=fan_in)
            )
        )
    assert_same_rows(actual, brute_force_trie(group_sorted_turns(rows)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abc", max_size=5), min_size=1, max_size=30), st.integers(1, 6))
def test_range_contraction_is_independent_of_batch_size(paths, batch_size):
    conversations = {-i * 7 % 31: path for i, path in enumerate(sorted(paths))}
    initial_stats = {
        "n_convs": 1,
        "n_children": 0,
        "n_leaves": 0,
        "saved_tokens": 0,
        "was_open": False,
    }
    terminal_nodes = [
        {
            "path": b"".join(turn.encode() * 16 for turn in path),
            "words": [1] * len(path),
            "conv_id": conv_id,
            **initial_stats,
        }
        for conv_id, path in conversations.items()
    ]
    with patch.object(prefix_trie, "_ROWS_AT_A_TIME", batch_size):
        rows = list(
            prefix_trie._iter_forest_rows(0, iter(terminal_nodes), is_last=True)
        )
    conv_id_by_key = {row["key"]: row["conv_id"] for row in rows if row.get("was_open")}
    nodes = []
    for row in rows:
        chain_parent_id = (
            conv_id_by_key[row["parent_key"]]
            if "parent_key" in row
            else row.get("parent_conv_id")
        )
        parent_ids = [row["conv_id"]] * (len(row["saved"]) - 1) + [chain_parent_id]
        for depth_offset, (parent_id, saved_tokens) in enumerate(
            zip(parent_ids, row["saved"], strict=True)
        ):
            n_children = 1 if depth_offset else row["n_children"]
            nodes.append(
                (
                    row["conv_id"],
                    row["depth"] - depth_offset,
                    parent_id,
                    row["n_convs"],
                    n_children,
                    row["n_leaves"],
                    saved_tokens,
                )
            )
    expected = brute_force_trie(
        {
            conv_id: tuple(("", turn) for turn in path)
            for conv_id, path in conversations.items()
        }
    )
    assert_same_rows(nodes, [row[:-1] for row in expected])


def test_handles_edge_case_rows(spark):
    rows = [
        (i // 2, None if i % 3 else 0, None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        rows[3],
        (None, 0, "user", "nobody's"),
        (50, 0, "a", "b:c"),
        (51, 0, "a:b", "c"),
        (52, -1, "", None),
    ]
    rows += [(conv_id, 0, "user", "word " * 1_000_000) for conv_id in (60, 61)]
    actual_df = with_ending_digests(
        build_prefix_trie(documents(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(actual_df, brute_force_trie(group_sorted_turns(rows)))


def test_ranges_stay_balanced_with_skewed_conversations_and_prefixes(
    spark, without_broadcast
):
    conv_id = F.floor(F.col("id") / 2)
    turn = F.col("id") % 2
    text = F.when(
        conv_id % 3 + turn <= 1, F.concat(F.lit("same "), conv_id % 3)
    ).otherwise(F.col("id").cast("string"))
    turns_df = (
        spark.range(60_000)
        .select(conv_id, turn, F.lit("user"), text)
        .toDF("conv_id", "turn", "role", "text")
    )
    max_range_sizes = []
    original_grow = prefix_trie._grow

    def spy_on_grow(nodes_df, is_last):
        max_range_sizes.append(
            nodes_df.groupBy("range").count().agg(F.max("count")).first()[0]
        )
        return original_grow(nodes_df, is_last)

    with support.settings(spark, MANY_PARTITIONS_CONF), patch.object(
        prefix_trie, "_grow", spy_on_grow
    ):
        actual = collect_tuples(with_ending_digests(build_prefix_trie(turns_df)))
    assert_same_rows(
        actual, brute_force_trie(group_sorted_turns(collect_tuples(turns_df)))
    )
    assert max_range_sizes[0] < 3000 and max_range_sizes[1] < 60


def test_handles_conversations_with_100k_turns(spark):
    conv_id = F.col("id") % 3
    turn = F.floor(F.col("id") / 3)
    text = F.when(turn == 60_000, conv_id.cast("string")).otherwise("go on")
    turns_df = (
        spark.range(300_000)
        .select(conv_id, turn, F.lit("user"), text)
        .toDF("conv_id", "turn", "role", "text")
    )
    nodes_df = build_prefix_trie(turns_df).nodes.drop("key")
    assert nodes_df.count() == 1 + 60_000 + 3 * 40_000
    assert_same_rows(
        nodes_df.where("depth = 0 OR n_children != 1"),
        [
            (0, 0, None, 3, 1, 3, 240_000),
            (0, 60_000, 0, 3, 3, 3, 4),
            *[(c, 100_000, c, 1, 0, 1, 0) for c in range(3)],
        ],
    )


@pytest.mark.parametrize("section_turns", [1, 3])
def test_conversations_can_branch_or_end_at_any_section_offset(
    spark, without_broadcast, section_turns
):
    rng = random.Random(section_turns)
    conversations = [[]]
    for _ in range(300):
        prefix = rng.choice(conversations)[: rng.randint(0, 20)]
        conversations.append(
            prefix + rng.choices(["a", "b c", ""], k=rng.randint(0, 7))
        )
    rng.shuffle(conversations)
    rows = [
        (i - 100, turn, "user", text)
        for i, conversation in enumerate(conversations)
        for turn, text in enumerate(conversation)
    ]
    trie = build_prefix_trie(
        documents(spark, rows, TURNS_SCHEMA), section_turns=section_turns
    )
    assert_same_rows(
        with_ending_digests(trie), brute_force_trie(group_sorted_turns(rows))
    )


def test_turn_numbering_splits_skewed_conversation_across_partitions(spark):
    conv_id = F.when(F.col("id") % 2 == 0, -1).otherwise(F.floor(F.col("id") / 10))
    turn = F.when(F.col("id") % 8 < 2, F.floor(F.col("id") / 50))
    text = F.coalesce((turn + F.col("id") % 3).cast("string"), F.lit("a repeated row"))
    turns_df = (
        spark.range(240_000)
        .select(conv_id, turn, F.lit("user"), text)
        .toDF("conv_id", "turn", "role", "text")
    )
    with support.settings(spark, MANY_PARTITIONS_CONF):
        actual = collect_tuples(
            number_turns(turns_df).select("*", F.spark_partition_id())
        )
    conversations = group_sorted_turns(collect_tuples(turns_df))
    expected = [
        (key, depth, *message)
        for key, messages in conversations.items()
        for depth, message in enumerate(messages, 1)
    ]
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    assert max(Counter(row[-1] for row in actual if row[0] == -1).values()) < 40_000


def test_collected_and_streamed_ending_digests_match_brute_force(
    spark, without_broadcast
):
    texts = (
        ["full list"] * 4096
        + ["one too many"] * 4097
        + ["a crowd"] * 12_000
        + ["alone"]
    )
    random.Random(0).shuffle(texts)
    rows = [(7 * i - 50_000, 0, "user", text) for i, text in enumerate(texts)]
    actual_df = with_ending_digests(
        build_prefix_trie(documents(spark, rows, TURNS_SCHEMA))
    )
    assert_same_rows(actual_df, brute_force_trie(group_sorted_turns(rows)))


def test_deduplicates_conversation_ids(spark):
    rows = [(1, 0, "user", "hello"), (2, 0, "user", "hello")]
    conv_ids_df = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id int")
    actual_df = with_ending_digests(
        build_prefix_trie(documents(spark, rows, TURNS_SCHEMA), conv_ids_df)
    )
    assert_same_rows(actual_df, brute_force_trie(group_sorted_turns(rows) | {3: ()}))


def test_handles_empty_input(spark):
    assert (
        with_ending_digests(
            build_prefix_trie(documents(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
