"""Test distributed execution helpers: bounded tile sizes, Bloom filter recall and shipping the library to executors."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import tillroll
from tests.support import assert_same_rows, settings
from tillroll.llm.tiles import (
    min_connected_nodes,
    find_bucket_components,
    map_tiles,
    plan_tiles,
)
from tillroll.operators.sieve import BloomFilter
from tillroll.scratch import materialize


def test_nodes_sharing_a_bucket_are_paired_exactly_once(spark, without_broadcast):
    rng = random.Random(1)
    buckets = [{0} if node % 3 == 0 else set() for node in range(240)]
    buckets = [
        node_buckets | {rng.randrange(1, 30), rng.randrange(30, 400)}
        for node_buckets in buckets
    ]
    members = [
        (node, 10, bucket)
        for node, node_buckets in enumerate(buckets)
        for bucket in node_buckets
    ]
    assignments = plan_tiles(
        spark.createDataFrame(members, "node long, n_shingles long, bucket long"),
        block_weight=10_000,
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        candidates = map_tiles(
            assignments,
            lambda rows, pairs: np.sort(rows["node"].to_numpy()[pairs], axis=0),
            "a long, b long",
        )
        same_bucket_pairs = [
            (a, b) for a, b in candidates.collect() if buckets[a] & buckets[b]
        ]
    assert_same_rows(
        same_bucket_pairs,
        [(a, b) for a, b in combinations(range(240), 2) if buckets[a] & buckets[b]],
    )


def test_skewed_bucket_is_split_into_small_tiles(spark, without_broadcast):
    bucket = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    members = (
        spark.range(15_000)
        .select("id", F.lit(0), bucket)
        .toDF("node", "n_shingles", "bucket")
    )
    tile_sizes = materialize(plan_tiles(members)).groupBy("tile").count()
    n_tiles, max_tile_size = tile_sizes.agg(F.count("*"), F.max("count")).first()
    assert n_tiles == 20 * 21 // 2 and max_tile_size < 600


def test_large_near_duplicate_cluster_is_connected_with_few_tile_assignments(
    spark, without_broadcast
):
    # Nodes below 2000 all match each other. The remaining three each match exactly one node.
    members = (
        spark.range(2003)
        .select("id", F.lit(0), F.lit(7))
        .toDF("node", "n_shingles", "bucket")
    )
    assignment_counts = []

    def compare_pairs(rows, pairs):
        nodes = rows["node"].to_numpy()
        low, high = np.sort(nodes[pairs], axis=0)
        return nodes, min_connected_nodes(
            nodes,
            pairs[:, (high < 2000) | (low == 2001) | ((low == 9) & (high == 2000))],
        )

    def count_and_link(assignments):
        assignment_counts.append(assignments.count())
        return map_tiles(assignments, compare_pairs, "node long, root long")

    result = find_bucket_components(members, count_and_link, block_weight=20_000)
    assert_same_rows(result.groupBy("component").count(), [(0, 2001), (2001, 2)])
    assert sum(assignment_counts) < 4 * 2003


@pytest.mark.parametrize(("slots", "most_passed"), [(4, 100_000), (1024, 1100)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, slots, most_passed
):
    key, df = F.col("id"), spark.range(100_000)
    bloom_filter = BloomFilter(df.where(key % 100 == 0), key, slots)
    passed = bloom_filter.passed(df, key)
    assert (
        passed.where(key % 100 == 0).count() == 1000 and passed.count() <= most_passed
    )
    assert passed.count() + bloom_filter.stopped(df, key).count() == 100_000


def test_executors_run_without_library_installed(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(tillroll.__file__).parents[1])!r})
from tillroll.llm.main_text import extract_main_text
from tillroll.session import build_session
pages = build_session("local[1]", {{"spark.checkpoint.dir": "shared"}}).sql("SELECT '<p>It works.' AS html")
print(extract_main_text(pages, keep=()).first().text)
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    output = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, timeout=300
    )
    assert b"It works." in output
