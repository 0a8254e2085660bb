"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step is an aggregation and a join, so a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import skew_join
from tillroll.scratch import iterate_until, materialize

_BATCHES_PER_CHUNK = 50


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of a two-column edge list with the smallest node in its `component`."""
    src, dst = map(F.col, node_pairs.columns)
    edges = node_pairs.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = _merge_within_partitions(edges.distinct())
    edges = iterate_until(
        edges,
        lambda df: _small_star(materialize(_large_star(df))),
        until=_is_star_forest,
    )
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest neighbour, if that is smaller than the parent."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    joined = skew_join(edges, min_neighbours, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    joined = skew_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("least")), "node"
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("degree") > 1)).isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Reduce bounded chunks of each partition to stars with a local union-find, to save global iterations."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.chunked_array(
                [batch[column] for column in ("node", "parent") for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            pairs = pc.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            children = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(children), nodes.take(root[children])], ["node", "parent"]
            )

    return edges.mapInArrow(union_find, edges.schema)
