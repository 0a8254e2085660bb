"""Weighted PageRank over many separate graphs at once.

With transition matrix `P`, the scores are proportional to the solution of
`visits = 1 + damping * P' visits`. Dangling nodes need no special handling in this form: teleportation
would spread the mass they leak uniformly, so normalizing the result restores it. Once no node changes by
more than `e` in an iteration, every node is within relative error `e` of its limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizing import estimated_bytes, shuffle_partitions
from tillroll.operators.skew import find_hot_keys, with_group_totals
from tillroll.scratch import iterate_until, materialize

_NODE_KEY = ["graph", "node"]
_SALTED_NODE_KEY = [*_NODE_KEY, "lane"]
# Iterations between checkpoints. A higher value means fewer writes but a longer query plan.
_STEPS_PER_PASS = 5
_EDGE_BYTES_PER_PARTITION = 8 * 1024**2


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the `score` of each `graph` and `node`: its stationary probability under a random walk.

    `edges` has `graph`, `source`, `target` and a positive `weight`. With probability `damping` the
    walk follows an edge chosen by weight; otherwise, and from dangling nodes, it teleports to a random
    node in the same graph. Scores are within relative error `tolerance` of their limits.

    The edges are partitioned once. Each iteration joins node visits to them and sums contributions by target,
    across all graphs, so no task has to hold an entire graph or all the edges of a high-degree node.
    """
    edges = with_group_totals(
        edges.withColumnRenamed("source", "node"), _NODE_KEY, leaving=F.sum("weight")
    )
    edges = edges.select(
        *_NODE_KEY,
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("chance"),
    )
    nodes = edges.select(
        "graph", F.explode(F.array("node", "target")).alias("node")
    ).distinct()
    # A self-loop with a null `chance` preserves each node and its previous visits through an iteration.
    edges = materialize(
        edges.unionByName(
            nodes.withColumn("target", F.col("node")), allowMissingColumns=True
        )
    )

    def has_converged(visits: DataFrame) -> bool:
        # Normalization can double the error, since the sum has the same relative error bound as each node.
        return visits.where(F.col("change") > tolerance / (2 + tolerance)).isEmpty()

    with _partitioned(edges) as edges:
        initial_state = edges.where(F.isnull("chance")).select(*_NODE_KEY, "lanes")
        initial_state = initial_state.withColumns(
            {"visits": F.lit(1 / (1 - damping)), "change": F.lit(1.0)}
        )
        visits = iterate_until(initial_state, partial(_advance, edges), has_converged)
    visits = with_group_totals(visits, ["graph"], all_visits=F.sum("visits"))
    return visits.select(
        *_NODE_KEY, (F.col("visits") / F.col("all_visits")).alias("score")
    )


@contextmanager
def _partitioned(edges: DataFrame) -> Iterator[DataFrame]:
    """Partition, sort and cache materialized edges, salting hot nodes into `lanes` buckets. Lost partitions are re-read."""
    num_partitions = min(
        shuffle_partitions(edges.sparkSession),
        2 + estimated_bytes(edges) // _EDGE_BYTES_PER_PARTITION,
    )
    hot_keys = find_hot_keys(edges, _NODE_KEY)
    num_salts = F.lit(1)
    columns = edges.columns
    if hot_keys is not None:
        edges = edges.join(
            hot_keys, F.xxhash64(*_NODE_KEY) == F.col("_key_hash"), "left"
        )
        num_salts = F.coalesce("_lanes", num_salts)
    salted = edges.select(
        *columns,
        num_salts.alias("lanes"),
        F.pmod(F.hash("target"), num_salts).alias("lane"),
    )
    cached = (
        salted.repartition(num_partitions, *_SALTED_NODE_KEY)
        .sortWithinPartitions(_SALTED_NODE_KEY)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _advance(edges: DataFrame, visits: DataFrame) -> DataFrame:
    is_self_loop = F.isnull("chance")
    new_visits = F.sum(
        F.when(is_self_loop, 1.0).otherwise(F.col("visits") * F.col("chance"))
    )
    prev_visits, num_salts = (
        F.max(F.when(is_self_loop, F.col(name))) for name in ("visits", "lanes")
    )
    for _ in range(_STEPS_PER_PASS):
        replicated = visits.select(
            *_NODE_KEY,
            F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
            "visits",
        )
        by_target = (
            edges.hint("merge")
            .join(replicated, _SALTED_NODE_KEY)
            .groupBy("graph", F.col("target").alias("node"))
        )
        visits = by_target.agg(
            num_salts.alias("lanes"),
            new_visits.alias("visits"),
            F.abs(new_visits - prev_visits).alias("change"),
        )
    return visits
