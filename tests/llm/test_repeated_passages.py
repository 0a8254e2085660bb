"""Tests for passage deduplication against a brute-force search of all word windows and paragraph pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations, groupby

import pytest

from tests.llm.made_up import (
    components,
    documents,
    make_edge_case_rows,
    generate_text,
    shingles,
    jaccard_similarity,
    replace_words,
)
from tests.support import assert_same_rows, read_table, collect_tuples
from tillroll.llm.minhash import LshBanding
from tillroll.llm.repeated_passages import (
    PassageSearchConfig,
    deduplicated_documents,
    remove_repeated_passages,
)


def brute_force_removed_spans(rows: list[tuple], min_words: int) -> list[tuple]:
    """Return the document ID, spans to remove and removed word count for each row."""
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    matches_by_row = [
        list(re.finditer(r"\S+", text or "", re.ASCII)) for _, text in rows
    ]
    windows, paragraphs, min_ranks = [], [], {}
    for row_idx, matches in enumerate(matches_by_row):
        words = [word[0].lower() for word in matches]
        windows += [
            (
                row_idx,
                range(start, start + min_words),
                tuple(words[start : start + min_words]),
            )
            for start in range(len(matches) - min_words + 1)
        ]
        for _, line in groupby(
            enumerate(matches),
            lambda item: item[1].string.count("\n", 0, item[1].start()),
        ):
            if len(positions := [pos for pos, _ in line]) >= min_words:
                paragraphs.append(
                    (
                        row_idx,
                        positions,
                        shingles(" ".join(words[pos] for pos in positions)),
                    )
                )

    pairs = combinations(range(len(paragraphs)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if jaccard_similarity(paragraphs[a][2], paragraphs[b][2]) >= 0.8
    ]
    clusters = components(len(paragraphs), edges)
    spans = windows + [
        (row_idx, positions, min(cluster))
        for (row_idx, positions, _), cluster in zip(paragraphs, clusters, strict=True)
    ]
    for row_idx, _, dedup_key in spans:
        min_ranks[dedup_key] = min(
            min_ranks.get(dedup_key, ranks[row_idx]), ranks[row_idx]
        )
    removed_positions = [set() for _ in rows]
    for row_idx, positions, dedup_key in spans:
        removed_positions[row_idx].update(
            positions if min_ranks[dedup_key] < ranks[row_idx] else ()
        )

    expected = []
    for (doc_id, _), matches, positions in zip(
        rows, matches_by_row, removed_positions, strict=True
    ):
        starts = [
            matches[pos].start()
            for pos in sorted(positions)
            if pos - 1 not in positions
        ]
        ends = [
            matches[pos].end() for pos in sorted(positions) if pos + 1 not in positions
        ]
        expected.append(
            (
                doc_id,
                [{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)],
                len(positions),
            )
        )
    return expected


def test_removes_only_long_passages_duplicated_from_earlier_documents(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 50)
    paragraph = generate_text(rng, 90)
    short_passage = generate_text(rng, 49)
    cases = {
        f"Intro {passage} more\n{paragraph}\nthen {short_passage}": None,
        f"Ünë 😀 {passage.upper().replace(' ', chr(10), 9)} goes on": "Ünë 😀\ngoes on",
        f"Title\n{replace_words(rng, paragraph, [45])}\nEnd": "Title\nEnd",
        f"  only {short_passage} {generate_text(rng, 30)}\n": None,
        passage: "",
        "{0}\n{0}".format(generate_text(rng, 60)): None,
    }
    actual_df = remove_repeated_passages(documents(spark, enumerate(cases))).orderBy(
        "doc_id"
    )
    assert collect_tuples(actual_df.select("text")) == [
        (original if expected is None else expected,)
        for original, expected in cases.items()
    ]


def test_handles_overlapping_duplicates_and_edge_case_rows(spark, without_broadcast):
    rng = random.Random(2)
    shared_passages = [
        generate_text(rng, count) for count in (11, 12, 13, 30, 70, 70, 100)
    ]

    def generate_fragment() -> str:
        text = rng.choice(shared_passages)
        edit_positions = rng.sample(range(text.count(" ")), rng.choice([0, 0, 1, 2]))
        return rng.choice(
            [replace_words(rng, text, edit_positions), generate_text(rng, 5)]
        ) + rng.choice(" \n\n")

    rows = [
        (n, "".join(generate_fragment() for _ in range(rng.randrange(6))))
        for n in range(150)
    ]
    rows += [
        *((n, shared_passages[-1]) for n in range(150, 230)),
        (None, shared_passages[3]),
        (7, "word " * 20),
        *make_edge_case_rows(1000),
    ]
    actual_df = remove_repeated_passages(
        documents(spark, rows), PassageSearchConfig(min_words=12, block_weight=5000)
    )
    assert_same_rows(actual_df.drop("text"), brute_force_removed_spans(rows, 12))


def test_corpus_output_matches_brute_force(spark, small):
    removals = brute_force_removed_spans(
        [(row["doc_id"], row["text"]) for row in read_table(small, "documents")], 50
    )
    expected = [
        (doc_id, len(spans), n_words, ",".join(map("{start}:{end}".format_map, spans)))
        for doc_id, spans, n_words in removals
    ]
    assert_same_rows(deduplicated_documents(spark, small).drop("text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_input_without_candidate_passages_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        [(*row, [], 0) for row in rows],
    )


def test_lsh_tuning_prioritizes_recall():
    assert LshBanding.tuned(0.8, 1e-3, 64) == LshBanding(14, 4)
    tuned_miss_rate, *cheaper_miss_rates = (
        banding.miss_chance(0.8)
        for banding in (LshBanding(14, 4), LshBanding(13, 4), LshBanding(12, 5))
    )
    assert tuned_miss_rate < 1e-3 < min(cheaper_miss_rates)
    with pytest.raises(ValueError, match="cannot find"):
        LshBanding.tuned(0.1, 1e-9, 64)
