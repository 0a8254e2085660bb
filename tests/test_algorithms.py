"""Tests that compare the generic operators with brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product
from statistics import median_low
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dataframe,
    plan_of,
    query,
    settings,
    collect_tuples,
)
from tillroll.operators import itemsets, random_walk
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.near_matches import (
    best_neighbours,
    one_edit_matches,
    explode_edit_patterns,
)
from tillroll.operators.random_walk import pagerank
from tillroll.operators.ranking import lower_medians, top_k, with_running_totals
from tillroll.plans.markets.switching import brand_preference_rank
from tillroll.plans.shoppers.activity import get_most_active_users
from tillroll.specs import TRANSACTIONS
from tillroll.statements import load_statement


@pytest.fixture
def numbers(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["a", "a", "b", None]), rng.choice([None, *range(-5, 30)]))
        for n in range(500)
    ]
    return make_dataframe(spark, "id int, kind string, value bigint", rows)


@pytest.mark.parametrize("within", [[], ["kind"]])
def test_running_totals_match_window_sum(numbers, within):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy(*within)
    actual_df = with_running_totals(
        numbers, order_by, within, total=F.col("value")
    ).select("id", "total", "total_overall")
    assert_same_rows(
        actual_df,
        numbers.select(
            "id", *[F.sum("value").over(w) for w in (window.orderBy(order_by), window)]
        ),
    )


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, numbers):
    expected = collect_tuples(top_k(numbers, [F.desc("value"), "id"], 7, ["kind"]))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}):
        assert_same_rows(top_k(numbers, [F.desc("value"), "id"], 7, ["kind"]), expected)
    assert len(expected) == 21


def test_lower_medians(numbers):
    rows = collect_tuples(numbers.where("value IS NOT NULL"))
    groups = {
        kind: [value for _, row_kind, value in rows if row_kind == kind]
        for kind in ("a", "b", None)
    }
    expected = [
        (kind, median_low(values), len(values)) for kind, values in groups.items()
    ]
    assert_same_rows(lower_medians(numbers, ["kind"], "value"), expected)


@pytest.mark.parametrize(
    ("users", "quantile", "threshold"), [(1, 0.9, 1), (12, 0.9, 10.9), (101, 0.07, 8)]
)
def test_users_exactly_at_the_percentile_are_included(
    spark, users, quantile, threshold
):
    rows = [
        {"user_id": user, "receipt_id": n}
        for user in range(1, users + 1)
        for n in range(user)
    ]
    actual_df = get_most_active_users(
        make_dataframe(spark, TRANSACTIONS.schema, rows), quantile
    ).select("receipts", "threshold")
    assert_same_rows(
        actual_df,
        [(count, float(threshold)) for count in range(math.ceil(threshold), users + 1)],
    )


@pytest.mark.parametrize("rows_per_batch", ["1", "10000"])
def test_connected_components_on_path_star_and_random_graphs(spark, rows_per_batch):
    rng = random.Random(2)
    path_nodes = rng.sample(range(1000, 1400), 400)
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges = [
        *pairwise(path_nodes),
        *((2050, n) for n in range(2000, 2100)),
        *random_edges,
        *random_edges,
        ("😀", "～"),
    ]
    edges = [(str(source), str(target)) for source, target in edges]

    components: dict[str, set[str]] = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]

    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert_same_rows(
            connected_components(
                make_dataframe(spark, "a string, b string", [*edges, ("1", None)])
            ),
            expected,
        )


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right, strict=True)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def test_finds_all_pairs_within_edit_distance_one(spark):
    texts = {
        "".join(letters)
        for length in range(5)
        for letters in product("ab😀", repeat=length)
    }
    long_text = "".join(random.Random(3).choices("abc", k=257))
    for text, pos in product(
        (long_text, long_text[:256], long_text[:128]),
        (0, 1, 126, 127, 128, 129, 255, 256, 257),
    ):
        texts |= {
            text,
            text[:pos] + text[pos + 1 :],
            text[:pos] + "é" + text[pos:],
            text[:pos] + "é" + text[pos + 1 :],
        }
    actual_df = one_edit_matches(
        make_dataframe(spark, "a string", zip(texts)),
        make_dataframe(spark, "b string", zip(texts)),
    )
    assert_same_rows(
        actual_df, [pair for pair in product(texts, texts) if within_one_edit(*pair)]
    )


def test_edit_pattern_size_is_linear_in_text_length(spark):
    text_dfs = [
        make_dataframe(spark, "a string", [("ab" * repeats,)])
        for repeats in (1000, 2000)
    ]
    short_bytes, long_bytes = (
        explode_edit_patterns(df, "a").toArrow().nbytes for df in text_dfs
    )
    assert (
        long_bytes == pytest.approx(2 * short_bytes, rel=0.01)
        and long_bytes < 100 * 4000
    )


def test_long_repeated_character_strings_match_once(spark):
    df = make_dataframe(spark, "a string", [("x" * 3000,), ("x" * 3001,), ("y",)])
    matches_df = best_neighbours(df, "a", F.col("a"))
    assert collect_tuples(
        matches_df.select(F.length("a"), F.length("neighbour.a"))
    ) == [(3001, 3000)]


def test_frequent_itemsets(spark):
    rng = random.Random(4)
    baskets = [
        rng.choices("abcdefghij", range(10, 0, -1), k=rng.randrange(1, 8))
        for _ in range(150)
    ]
    counts = Counter(
        items
        for basket in baskets
        for n in (1, 2, 3, 4)
        for items in combinations(sorted({*basket}), n)
    )
    expected = [
        (
            list(items),
            count,
            count / 150,
            count / 150 / math.prod(counts[(item,)] / 150 for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 4
    ]
    basket_items_df = make_dataframe(
        spark,
        "basket int, item string",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    assert_same_rows(frequent_itemsets(basket_items_df, 4, Fraction(1, 40)), expected)


def test_oversized_basket_counts_toward_support_without_enumerating_pairs(spark):
    # Every item in the oversized basket is frequent, so enumerating it would produce over a billion pairs.
    items_df = spark.range(50_000).toDF("item")
    pair_baskets_df = items_df.select(
        F.floor(F.col("item") / 2).alias("basket"), "item"
    )
    oversized_basket_df = items_df.select(F.lit(-1).alias("basket"), "item")
    actual_df = frequent_itemsets(
        pair_baskets_df.union(oversized_basket_df), 3, Fraction(0), min_baskets=2
    )
    assert_same_rows(
        actual_df.select("items", "baskets"),
        [([n, n + 1], 2) for n in range(0, 50_000, 2)],
    )


def test_two_oversized_baskets_generate_no_extra_candidate_pairs(spark):
    items_df = spark.range(1500).toDF("item")
    basket_col = F.explode(
        F.array(F.floor(F.col("item") / 2), F.lit(-1), F.lit(-2))
    ).alias("basket")
    with patch.object(itemsets, "_grow", wraps=itemsets._grow) as grow_spy:
        actual_df = frequent_itemsets(
            items_df.select(basket_col, "item"), 3, Fraction(0), min_baskets=3
        )
    assert_same_rows(
        actual_df.select("items", "baskets"),
        [([n, n + 1], 3) for n in range(0, 1500, 2)],
    )
    assert [itemsets._grow(*call.args).count() for call in grow_spy.call_args_list] == [
        750,
        0,
    ]


def test_large_basket_pairs_are_enumerated_once(spark):
    basket_items_df = spark.range(900).select(
        (F.col("id") % 2).alias("basket"), F.floor(F.col("id") / 2).alias("item")
    )
    actual_df = frequent_itemsets(basket_items_df, 2, Fraction(0), min_baskets=2)
    assert collect_tuples(actual_df.groupBy("baskets").count()) == [
        (2, math.comb(450, 2))
    ]


def solve_stationary_distribution(edges: list[tuple]) -> dict:
    """Compute the stationary probability of each (graph, node) from the random walk's transition matrix."""
    probabilities = {}
    for graph in {edge[0] for edge in edges}:
        graph_edges = [edge[1:] for edge in edges if edge[0] == graph]
        nodes = sorted({node for edge in graph_edges for node in edge[:2]})
        weights = np.zeros((len(nodes), len(nodes)))
        for source, target, weight in graph_edges:
            weights[nodes.index(source), nodes.index(target)] += weight
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = 0.85 * weights / weights.sum(
            axis=1, keepdims=True
        ) + 0.15 / len(nodes)
        probabilities |= dict(
            zip(
                product([graph], nodes),
                np.linalg.matrix_power(transition_matrix, 500)[0],
                strict=True,
            )
        )
    return probabilities


@pytest.mark.parametrize("tolerance", [1e-3, 1e-6])
def test_pagerank_converges_within_tolerance(spark, tolerance):
    rng = random.Random(5)
    edges = [
        ("large", a, b, rng.randrange(1, 9))
        for a, b in product(range(12), repeat=2)
        if rng.random() < 0.4
    ]
    edges += [
        ("large", 0, 99, 1),
        ("large", 98, 0, 1),
        ("swing", 1, 2, 1),
        ("swing", 2, 1, 1),
        ("swing", 3, 1, 5),
    ]
    edges_df = make_dataframe(
        spark, "graph string, source int, target int, weight bigint", edges
    )
    actual = collect_tuples(pagerank(edges_df, tolerance=tolerance))
    assert {(graph, node): score for graph, node, score in actual} == pytest.approx(
        solve_stationary_distribution(edges), rel=tolerance
    )


def test_pagerank_avoids_reshuffling_edges_and_salts_high_degree_nodes(
    spark, without_broadcast
):
    n_leaves = 6000
    original_advance = random_walk._advance
    calls = []
    star_df = spark.range(1, n_leaves + 1).selectExpr(
        "'star' AS graph", "0L AS source", "id AS target", "1 AS weight"
    )

    def advance_spy(edges_df, visits_df):
        calls.append(
            (edges_df.where("node = 0").select("lane").distinct().count(), edges_df)
        )
        plan = plan_of(original_advance(edges_df, visits_df)).splitlines()
        scan_parents = [
            "".join(plan[i - 2 : i])
            for i, line in enumerate(plan)
            if "InMemoryTableScan" in line
        ]
        assert scan_parents and all(
            "SortMergeJoin" in operators and "Exchange" not in operators
            for operators in scan_parents
        )
        return original_advance(edges_df, visits_df)

    with patch.object(random_walk, "_advance", advance_spy):
        scores = {node: score for _, node, score in collect_tuples(pagerank(star_df))}
    total_visits = 1 + n_leaves + 0.85
    expected = {0: 1 / total_visits} | dict.fromkeys(
        range(1, n_leaves + 1), (1 + 0.85 / n_leaves) / total_visits
    )
    assert scores == pytest.approx(expected, rel=1e-9)
    n_salts, edges_df = calls[0]
    assert n_salts > 8 and not edges_df.storageLevel.useDisk


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_brand_preference_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = [
        row[:4]
        for row in query(data_dir, load_statement("brand_switching"))
        if row[1] != row[2]
    ]
    gained, lost = Counter(), Counter()
    for category, source, target, count in edges:
        gained[category, target] += count
        lost[category, source] += count

    actual = collect_tuples(brand_preference_rank(spark, data_dir))
    assert {row[:2]: row[4] for row in actual} == pytest.approx(
        solve_stationary_distribution(edges), rel=1e-3
    )
    assert all(row[2:4] == (gained[row[:2]], lost[row[:2]]) for row in actual)
