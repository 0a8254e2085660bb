"""Test spaced-seed decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, product
from operator import ne
from unittest.mock import patch

import pytest

from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, read_table, records, collect_tuples
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    SpacedSeeds,
    benchmark_contamination,
    drop_contaminated,
    find_overlaps,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(texts: list[str], items: list[str]) -> list[tuple]:
    windows = defaultdict(list)
    for (doc_id, doc_words), (item_id, item_words) in product(
        enumerate(map(str.split, texts)), enumerate(map(str.split, items))
    ):
        width = min(len(item_words), 13)
        for doc_start, item_start in product(
            range(len(doc_words) - width + 1), range(len(item_words) - width + 1)
        ):
            mismatches = sum(
                map(
                    ne,
                    doc_words[doc_start : doc_start + width],
                    item_words[item_start : item_start + width],
                )
            )
            if width and mismatches <= (width >= 7) + (width == 13):
                windows[doc_id, item_id, doc_start - item_start].append(
                    (doc_start, doc_start + width, item_start, mismatches)
                )
    return [
        (*key[:2], hits[0][0], hits[-1][1], hits[0][2], min(hit[3] for hit in hits))
        for key, hits in windows.items()
    ]


def test_overlaps_allow_at_most_two_substitutions_at_any_position(spark):
    rng = random.Random(1)
    item = generate_text(rng, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        f"{generate_text(rng, i % 9)} {replace_words(rng, item, positions)} {generate_text(rng, i % 4)}"
        for i, positions in enumerate(substitutions)
    ]
    result = find_overlaps(
        documents(spark, enumerate(texts)),
        documents(spark, [(5, item)], BENCHMARK_SCHEMA),
    )
    assert_same_rows(
        result,
        [
            (i, 5, i % 9, i % 9 + 13, 0, len(positions))
            for i, positions in enumerate(substitutions)
            if len(positions) < 3
        ],
    )


def test_overlaps_match_brute_force_on_two_word_vocabulary(spark, without_broadcast):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    items = [" ".join(rng.choices("ab", k=n_words)) for n_words in (*range(15), 30)]
    result = find_overlaps(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert_same_rows(result, brute_force_overlaps(texts, items))


def test_drop_contaminated_ignores_case_and_punctuation_and_preserves_columns(spark):
    item = generate_text(random.Random(3), 20)
    contaminated_rows = [
        (-1, f"Quiz: {item.upper().replace(' ', ', ')}?"),
        (-2, item.replace(" ", "\n")),
        (-2, "the same id"),
    ]
    benchmark = documents(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "a b c d")],
        BENCHMARK_SCHEMA,
    )
    assert_same_rows(
        drop_contaminated(
            documents(spark, contaminated_rows + make_edge_case_rows(0)), benchmark
        ),
        documents(spark, make_edge_case_rows(0)),
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d e f g")]), ([(1, "a b c d e f g")], [])]
)
def test_empty_tables(spark, texts, items):
    result = drop_contaminated(
        documents(spark, texts), documents(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_tuples(result.select("doc_id", "text")) == texts


def test_short_items_and_unspaced_scripts(spark, tmp_path):
    rng = random.Random(4)
    question = (
        "一辆汽车以每小时六十公里的速度行驶，三个半小时之后它一共行驶了多少公里？"
    )
    items = [
        generate_text(rng, 6),
        generate_text(rng, 12),
        question,
        "forty two",
        generate_text(rng, 7),
    ]
    texts = [
        items[0],
        replace_words(rng, items[1], [5]),
        f"请回答{question.replace('六', '七')}谢谢",
        "Forty-two!",
    ]
    texts += [
        replace_words(rng, items[4], [3]),
        replace_words(rng, items[0], [2]),
        replace_words(rng, items[1], [3, 8]),
    ]
    rows = [
        (doc_id, f"{generate_text(rng, 9)} {text} {generate_text(rng, 9)}")
        for doc_id, text in enumerate(texts)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, enumerate(items), BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_same_rows(
        benchmark_contamination(spark, str(tmp_path)).select(
            "doc_id", "contaminated", "items", "brief_items"
        ),
        [(doc_id, True, str(doc_id), "") for doc_id in (0, 1, 2, 4)]
        + [(3, False, "", "3"), (5, False, "", ""), (6, False, "", "")],
    )


def test_phrase_shared_by_many_items_is_compared_once(spark):
    rng = random.Random(5)
    shared_prefix = generate_text(rng, 40)
    items = documents(
        spark,
        [
            (item_id, f"{shared_prefix} {generate_text(rng, 9)}")
            for item_id in range(200)
        ],
        BENCHMARK_SCHEMA,
    )
    text = " ".join(shared_prefix.split()[10:19])
    pair_counts = []
    original_verify = decontamination._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    with patch.object(decontamination, "_verified", count_and_verify):
        assert find_overlaps(documents(spark, [(1, text)]), items).isEmpty()
    assert pair_counts == [4]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("######",))


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = {
        row["item_id"]: normalize_text(row) for row in read_table(medium, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_table(medium, "documents")
    }
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id in sorted(items) if items[item_id] in text
        )
        for doc_id, text in texts.items()
    }
    result = records(benchmark_contamination(spark, medium))
    assert (
        any(expected.values())
        and {row["doc_id"]: row["items"] for row in result} == expected
    )
    assert all(row["contaminated"] == bool(row["items"]) for row in result)
