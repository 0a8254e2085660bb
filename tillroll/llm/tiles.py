"""Skew-tolerant pairwise comparison of nodes that share a bucket, without materializing the pairs.

Each node's largest bucket is its primary bucket (the `home` column). The nodes of a primary bucket are
hash-partitioned into blocks of bounded weight. A *tile* is one block, or two blocks that share a bucket.
A node is assigned only to tiles where it shares a bucket with another node. As a result, each candidate
pair is compared in exactly one tile, similar nodes usually share a block and are shuffled once, and a hot
bucket is spread over many small tiles and tasks. Pairs are generated only inside a task.

When only connected components are needed, most tiles of a hot bucket are redundant. A few tiles group its
near-duplicates into *clusters* (the `clan` column), and further comparisons within a cluster are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.ragged import concat_ranges
from tillroll.llm.tasks import Batches, Columns, split_by_cost, map_batches
from tillroll.operators.components import connected_components
from tillroll.operators.skew import (
    AddTotals,
    skew_join,
    apply_per_key,
    with_group_totals,
)
from tillroll.scratch import materialize

# A block holds about this many shingles, or 256 nodes if they are small.
BLOCK_WEIGHT = 256_000
_NODE_WEIGHT = 1000
# Buckets with more blocks than this are hot and are searched for clusters, using a tree with this fan-out.
_HOT_BUCKET_BLOCKS = 16
_NO_CLUSTER = 0


def plan_tiles(members: DataFrame, block_weight: int = BLOCK_WEIGHT) -> DataFrame:
    """Convert (`node`, `n_shingles`, `bucket`) rows into tile assignments: (`tile`, `side`, `node`, `weight`)."""
    return _plan_bucket_pairs(
        _assign_blocks(_assign_primary_buckets(members), block_weight)
    )


def find_bucket_components(
    members: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the connected `component` of each `node` that has an edge to another node in a shared bucket.

    `find_edges` maps tile assignments to node pairs that connect all matches found within each tile. The
    result is the same as comparing all tiles, but the cost of a near-duplicate cluster is linear in its size.
    """
    nodes, hot_nodes = _assign_with_hot_buckets(members, block_weight)
    if hot_nodes is None:
        return connected_components(
            find_edges(_plan_bucket_pairs(_assign_blocks(nodes, block_weight)))
        )

    initial_components = materialize(
        connected_components(find_edges(_plan_tree_pairs(hot_nodes)))
    )
    clusters = with_group_totals(
        nodes.join(initial_components, "node"),
        ["component"],
        clan_weight=F.sum("weight"),
    )
    clusters = clusters.where(F.col("clan_weight") > block_weight).select(
        "node", F.xxhash64("component").alias("clan")
    )
    return connected_components(
        initial_components.union(
            find_edges(_plan_cross_cluster_pairs(nodes, clusters, block_weight))
        )
    )


def plan_cross_cluster_tiles(
    members: DataFrame,
    find_clusters: Callable[[DataFrame], DataFrame],
    block_weight: int = BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Like `plan_tiles`, but skip pairs within a cluster. Return the assignments and (`node`, `clan`) memberships.

    `find_clusters` receives the nodes of hot primary buckets, each with its `home` and zero-based `part`. Every
    node it returns must be guaranteed to match all other returned nodes with the same `home`.
    """
    nodes, hot_nodes = _assign_with_hot_buckets(members, block_weight)
    if hot_nodes is None:
        return _plan_bucket_pairs(_assign_blocks(nodes, block_weight)), nodes.select(
            "node", "clan"
        ).where(F.lit(False))
    clusters = materialize(
        find_clusters(hot_nodes).select("node", F.xxhash64("home").alias("clan"))
    )
    return _plan_cross_cluster_pairs(nodes, clusters, block_weight), clusters


def map_tiles(
    assignments: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func(batch, pairs)` to batches of complete tiles. Each column of `pairs` holds two row indices to compare."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for table in _rebatch_by_tile(batches):
            bounds = _tile_bounds(table)
            weights = np.add.reduceat(table["weight"].to_numpy(), bounds[:-1])
            for start, end in split_by_cost(weights, BLOCK_WEIGHT):
                batch = pa.concat_batches(
                    table[bounds[start] : bounds[end]].to_batches()
                )
                yield func(batch, _candidate_row_pairs(batch))

    return map_batches(
        assignments.repartition("tile").sortWithinPartitions("tile", "side"),
        process_partition,
        schema,
    )


def min_connected_nodes(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each row's connected component, given `edges` as pairs of row indices."""
    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    endpoints = node_indices[edges]
    root = np.arange(len(unique_nodes))
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return unique_nodes[root[node_indices]]


def _assign_primary_buckets(members: DataFrame) -> DataFrame:
    """Return each node that shares a bucket, with its shared `buckets` and the largest of them as `home`."""

    def drop_singleton_buckets(df: DataFrame, add_totals: AddTotals) -> DataFrame:
        return add_totals(df, ["bucket"], crowd=F.count("*")).where(F.col("crowd") > 1)

    return (
        apply_per_key(members, ["bucket"], drop_singleton_buckets)
        .groupBy("node", (F.col("n_shingles") + _NODE_WEIGHT).alias("weight"))
        .agg(
            F.max_by("bucket", F.struct("crowd", "bucket")).alias("home"),
            F.collect_list("bucket").alias("buckets"),
        )
        .withColumn("clan", F.lit(_NO_CLUSTER))
    )


def _assign_with_hot_buckets(
    members: DataFrame, block_weight: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return all nodes with their primary buckets, and hot-bucket nodes with their blocks (None if no bucket is hot).

    A large group of near-duplicates fills one bucket per band, and nodes missing from the largest are assigned to
    the next largest. A hot primary bucket therefore absorbs the nodes assigned to any bucket containing most of its own.
    """
    nodes = materialize(_assign_primary_buckets(members))
    bucket_sizes = nodes.groupBy("home").agg(
        _blocks_needed(block_weight), F.count("*").alias("settlers")
    )
    hot_buckets = materialize(bucket_sizes.where(F.col("blocks") > _HOT_BUCKET_BLOCKS))
    if hot_buckets.isEmpty():
        return nodes, None
    memberships = skew_join(nodes, hot_buckets, "home").select(
        "home", "settlers", F.explode("buckets").alias("bucket")
    )
    overlaps = (
        memberships.groupBy("home", "settlers", "bucket")
        .count()
        .where(2 * F.col("count") > F.col("settlers"))
    )
    bucket_mapping = (
        overlaps.groupBy("bucket")
        .agg(F.max_by("home", F.struct("settlers", "home")))
        .toDF("home", "new_home")
    )
    reassigned = skew_join(
        nodes, materialize(bucket_mapping), "home", "left"
    ).withColumn("home", F.coalesce("new_home", "home"))
    nodes = materialize(reassigned.drop("new_home"))
    return nodes, _assign_blocks(nodes, block_weight).where(
        F.col("blocks") > _HOT_BUCKET_BLOCKS
    )


def _plan_cross_cluster_pairs(
    nodes: DataFrame, clusters: DataFrame, block_weight: int
) -> DataFrame:
    reassigned = (
        nodes.drop("clan")
        .join(clusters, "node", "left")
        .withColumn("home", F.coalesce("clan", "home"))
    )
    return _plan_bucket_pairs(
        _assign_blocks(reassigned.fillna(_NO_CLUSTER, ["clan"]), block_weight)
    )


def _blocks_needed(block_weight: int) -> Column:
    return F.ceil(F.sum("weight") / block_weight).alias("blocks")


def _assign_blocks(nodes: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each primary bucket, adding the block count (`blocks`), index (`part`) and id (`block`)."""
    with_counts = with_group_totals(
        nodes, ["home"], blocks=_blocks_needed(block_weight)
    )
    partitioned = with_counts.withColumn("part", F.pmod(F.xxhash64("node"), "blocks"))
    return partitioned.withColumn("block", F.xxhash64("home", "part"))


def _plan_bucket_pairs(node_blocks: DataFrame) -> DataFrame:
    """Return tile assignments covering every pair of nodes that share a bucket, except pairs within a cluster."""
    groups = node_blocks.withColumn("bucket", F.explode("buckets")).groupBy(
        "bucket", "clan", "block"
    )
    groups = materialize(
        groups.agg(F.collect_list(F.struct("node", "weight")).alias("nodes"))
    )
    blocks = groups.drop("nodes")
    is_unclustered = F.col("clan") == _NO_CLUSTER
    other_blocks = blocks.withColumnsRenamed({"clan": "other_clan", "block": "other"})
    block_pairs = (
        blocks.join(other_blocks.drop("other").distinct(), "bucket")
        .where(is_unclustered | (F.col("clan") != F.col("other_clan")))
        .join(other_blocks, ["bucket", "other_clan"])
        .where(F.col("block") != F.col("other"))
    )
    cross_block = block_pairs.select("bucket", "block", "other").join(
        groups, ["bucket", "block"]
    )
    within_block = groups.where(is_unclustered & (F.size("nodes") > 1)).withColumn(
        "other", F.col("block")
    )
    tile_nodes = (
        cross_block.unionByName(within_block)
        .groupBy("block", "other")
        .agg(F.collect_list("nodes").alias("nodes"))
    )
    return _to_tile_assignments(
        tile_nodes.select(
            "block", "other", F.inline(F.array_distinct(F.flatten("nodes")))
        )
    )


def _plan_tree_pairs(node_blocks: DataFrame) -> DataFrame:
    """Return tile assignments pairing each block only with its parent and children in a tree per primary bucket."""
    part = F.col("part")
    other_part = F.col("other_part")
    children = F.sequence(
        part * _HOT_BUCKET_BLOCKS + 1, (part + 1) * _HOT_BUCKET_BLOCKS
    )
    neighbours = F.array_append(children, F.floor((part - 1) / _HOT_BUCKET_BLOCKS))
    tile_nodes = node_blocks.withColumn("other_part", F.explode(neighbours)).where(
        other_part.between(0, F.col("blocks") - 1)
    )
    return _to_tile_assignments(
        tile_nodes.withColumn("other", F.xxhash64("home", other_part))
    )


def _to_tile_assignments(tile_nodes: DataFrame) -> DataFrame:
    block, other = F.col("block"), F.col("other")
    tile = F.xxhash64(F.least(block, other), F.greatest(block, other))
    side = F.when(block < other, -1).when(block > other, 1).otherwise(0)
    return tile_nodes.select(tile.alias("tile"), side.alias("side"), "node", "weight")


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        if last_start := _tile_bounds(table)[-2]:
            yield table[:last_start]
        pending = table[last_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _tile_bounds(assignments: pa.Table | pa.RecordBatch) -> np.ndarray:
    tiles = assignments["tile"].to_numpy()
    return np.concatenate(
        [[0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]]
    )


def _candidate_row_pairs(assignments: pa.RecordBatch) -> np.ndarray:
    """Return row index pairs: all pairs within a single-block tile (side 0), otherwise side -1 crossed with side 1."""
    bounds = _tile_bounds(assignments)
    sides = assignments["side"].to_numpy()
    rows = np.arange(len(assignments))
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    n_right_rows = np.repeat(
        np.add.reduceat(sides == 1, bounds[:-1], dtype=np.int64), np.diff(bounds)
    )
    n_candidates = np.select(
        [sides == 0, sides == -1], [tile_ends - rows - 1, n_right_rows]
    )
    return np.stack(
        [
            np.repeat(rows, n_candidates),
            concat_ranges(tile_ends - n_candidates, n_candidates),
        ]
    )
