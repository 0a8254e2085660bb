"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    components,
    documents,
    make_edge_case_rows,
    generate_text,
    shingles,
    jaccard_similarity,
    replace_words,
)
from tests.support import assert_same_rows, read_table, settings, collect_tuples
from tillroll.llm import jaccard_join
from tillroll.llm.jaccard_join import (
    DEFAULT_JOIN,
    BayesianJoin,
    drop_near_duplicates,
    near_duplicate_classes,
    compute_posterior_probabilities,
    cluster_similar_documents,
)
from tillroll.llm.words import Words


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Return each row's document ID, cluster ID and degree by comparing all pairs."""
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    degrees = np.bincount(np.array(edges).reshape(-1), minlength=len(rows)).tolist()
    member_ids = [
        {rows[member][0] for member in component} - {None}
        for component in components(len(rows), edges)
    ]
    cluster_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return [
        (row[0], *cluster_info)
        for row, *cluster_info in zip(rows, cluster_ids, degrees, strict=True)
    ]


@pytest.fixture(scope="module")
def rows():
    """Build near-threshold variants, exact duplicates (a third of rows), a transitive chain, boundary pairs and edge cases."""
    rng = random.Random(1)
    base_text, chain_text, boundary_text = (
        generate_text(rng, 120),
        generate_text(rng, 100),
        generate_text(rng, 44),
    )
    texts = [
        replace_words(rng, base_text, rng.sample(range(120), rng.randrange(5)))
        for _ in range(110)
    ] + [base_text] * 90
    texts += [
        chain_text := replace_words(rng, chain_text, [9 * step]) for step in range(10)
    ]
    texts += [
        boundary_text,
        f"{boundary_text} {generate_text(rng, 10)}",
        f"{generate_text(rng, 11)} {boundary_text}",
        boundary_text.upper().replace(" ", "\n"),
    ]
    texts += [generate_text(rng, 60) for _ in range(40)]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, base_text), *make_edge_case_rows(1000)]


@pytest.mark.parametrize("block_weight", [3000, 20_000, DEFAULT_JOIN.block_weight])
def test_clusters_and_link_counts_match_brute_force(
    spark, without_broadcast, rows, block_weight
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        result = cluster_similar_documents(
            documents(spark, rows), BayesianJoin(block_weight=block_weight)
        )
        assert_same_rows(
            result.select("doc_id", "class_id", "n_links"), brute_force_clusters(rows)
        )


def test_deduplication_without_link_counts_matches_brute_force_clusters(spark, rows):
    result = drop_near_duplicates(
        documents(spark, rows), BayesianJoin(block_weight=3000)
    )
    assert {doc_id for (doc_id,) in collect_tuples(result.select("doc_id"))} == {
        row[1] for row in brute_force_clusters(rows)
    }


def test_comparison_count_scales_roughly_linearly_with_cluster_size(spark):
    rng = random.Random(4)
    pair_counts = []
    original_verify = jaccard_join._SimilaritySearch.verify
    base_text = generate_text(rng, 200)
    outliers = [
        (-n_edits, replace_words(rng, base_text, range(5, 5 + 10 * n_edits, 10)))
        for n_edits in (3, 4, 9)
    ]

    def count_and_verify(search, assignments):
        n_left, n_self_join, n_right = (
            F.count_if(F.col("side") == side) for side in (-1, 0, 1)
        )
        pairs_per_tile = assignments.groupBy("tile").agg(
            (n_left * n_right + n_self_join * (n_self_join - 1) / 2).alias("pairs")
        )
        pair_counts.append(pairs_per_tile.agg(F.sum("pairs")).first()[0])
        return original_verify(search, assignments)

    for cluster_size in (400, 800):
        rows = [
            (doc_id, replace_words(rng, base_text, [doc_id % 200]))
            for doc_id in range(cluster_size)
        ] + outliers
        with patch.object(jaccard_join._SimilaritySearch, "verify", count_and_verify):
            result = cluster_similar_documents(
                documents(spark, rows + rows[:5]), BayesianJoin(block_weight=15_000)
            )
        assert_same_rows(
            result.select("doc_id", "class_id", "n_links"),
            brute_force_clusters(rows + rows[:5]),
        )
    assert pair_counts[1] < 2.3 * pair_counts[0] < 5000


def test_corpus_clusters_match_brute_force(spark, small):
    expected = brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in read_table(small, "documents")]
    )
    assert_same_rows(
        near_duplicate_classes(spark, small).select("doc_id", "class_id", "n_links"),
        expected,
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    expected = [(1, text_a), (2, text_b), (3, None), (None, text_c), (9, "alone")]
    duplicates = [
        (1, text_a),
        (2, text_a),
        (4, replace_words(rng, text_b, [50])),
        (5, " "),
        (None, text_b),
        (None, text_c),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicates + expected)),
        documents(spark, expected),
    )


def test_empty_table(spark):
    assert collect_tuples(cluster_similar_documents(documents(spark, []))) == []


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 24, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail_probability = density[grid >= 0.8].sum() / density.sum()
        assert compute_posterior_probabilities(32, 0.8)[matches] == pytest.approx(
            tail_probability, rel=1e-4
        )


@pytest.mark.parametrize(("own_words", "least", "most"), [(10, 500, 500), (50, 0, 5)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_candidates(
    own_words, least, most
):
    rng = random.Random(3)
    banding = DEFAULT_JOIN.banding
    texts = [
        f"{prefix} {generate_text(rng, own_words)}"
        for prefix in (generate_text(rng, 84) for _ in range(500))
        for _ in range(2)
    ]
    signatures = banding.sign(Words(pa.array(texts)).shingles(5))
    pairs = np.arange(1000).reshape(-1, 2).T
    assert banding.colliding(signatures, pairs).shape[1] > 150
    assert least <= DEFAULT_JOIN.survivors(signatures, pairs).shape[1] <= most
