"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

Based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).

1. Identical texts are deduplicated into one node with a MinHash signature.
2. Nodes that collide in an LSH band are candidate pairs. Their signatures are compared incrementally,
   and a pair is pruned as soon as its posterior probability of reaching the threshold is negligible.
3. Text is joined back only for nodes in the remaining pairs, which are verified with exact Jaccard similarity.

Candidates are compared in tiles of bounded size, and each tile emits one row per node. Pairs are never shuffled.

Large near-duplicate clusters avoid pairwise comparison. Jaccard distance obeys the triangle inequality, so all
texts within half the maximum distance of a cluster's consensus form a clique, and only need to be counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.identity import text_digest
from tillroll.functions.measures import or_zero, record
from tillroll.llm.corpus import Corpus
from tillroll.llm.minhash import SHINGLE_WORDS, SIMILARITY, LshBanding, jaccard
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from tillroll.llm.tiles import (
    BLOCK_WEIGHT,
    min_connected_nodes,
    find_bucket_components,
    map_tiles,
    plan_cross_cluster_tiles,
)
from tillroll.llm.words import Words
from tillroll.operators.components import connected_components
from tillroll.operators.sieve import BloomFilter
from tillroll.operators.skew import skew_join, with_group_totals
from tillroll.scratch import materialize, materialize_with_cleanup

_VALUES_PER_STEP = 32


@dataclass(frozen=True)
class BayesianJoin:
    """Similarity criteria and error bounds for the self-join.

    Attributes:
        max_miss: The probability that LSH misses a pair exactly at the threshold.
        tolerance: A candidate is pruned when its probability of reaching the threshold falls below this.
        block_weight: The size of the blocks that make up a tile. It does not affect results.
    """

    threshold: float = SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    max_miss: float = 1e-6
    tolerance: float = 1e-6
    max_values: int = 192
    block_weight: int = BLOCK_WEIGHT

    @cached_property
    def banding(self) -> LshBanding:
        """The LSH banding used to generate candidate pairs."""
        return LshBanding.tuned(self.threshold, self.max_miss, self.max_values)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to pass each pruning step, keyed by the number of values compared so far."""
        steps = [
            *range(_VALUES_PER_STEP, self.banding.n_values, _VALUES_PER_STEP),
            self.banding.n_values,
        ]
        return {
            n: sum(
                p < self.tolerance
                for p in compute_posterior_probabilities(n, self.threshold)
            )
            for n in steps
        }

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the columns of `pairs` that collide in a band and pass every pruning step."""
        pairs = self.banding.colliding(signatures, pairs)
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, min_matches in self.least_matches.items():
            values = signatures[:, start:end]
            matches += (values[pairs[0]] == values[pairs[1]]).sum(axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return pairs


DEFAULT_JOIN = BayesianJoin()


def compute_posterior_probabilities(n_compared: int, threshold: float) -> list[float]:
    """Return P(similarity >= `threshold`) for each match count from 0 to `n_compared`.

    Under a uniform prior the posterior is a beta distribution, whose tail is a sum of binomial terms.
    """
    n = n_compared + 1
    return list(
        accumulate(
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n)
        )
    )


def cluster_similar_documents(
    documents: DataFrame, config: BayesianJoin = DEFAULT_JOIN
) -> DataFrame:
    """Return each row's `doc_id`, near-duplicate cluster and number of links to similar documents.

    | Column | Meaning |
    | --- | --- |
    | `class_id` | The minimum `doc_id` in the row's connected component, including its own |
    | `n_links` | The number of other rows with similarity of at least `threshold`, including exact duplicates |
    | `n_text_links` | The number of distinct texts among those rows, excluding its own |
    | `kept` | Whether the row is its cluster's representative |

    Text is split on whitespace and lowercased. A text shorter than the shingle size forms a single shingle.
    Null and blank texts are duplicates of each other. Repeated rows count as ordinary duplicates and share
    the same `kept` value. A row with a null id is the representative only if all ids in its cluster are
    null. Other columns are ignored, and empty input returns no rows. Each text is processed in full and
    needs about 50 times its size in memory.
    """
    search = _SimilaritySearch(documents, config)

    def find_links() -> DataFrame:
        assignments, cliques = plan_cross_cluster_tiles(
            search.members, search.near_consensus, config.block_weight
        )
        return search.verify(assignments).union(search.links_within(cliques))

    verified = materialize_with_cleanup(documents.sparkSession, find_links)
    counts = verified.groupBy("node").agg(
        F.sum("links").alias("links"), F.sum("text_links").alias("text_links")
    )
    clusters = search.with_leaders(
        connected_components(verified.select("node", "root"))
    ).join(counts, "node", "left")
    return search.by_row(clusters).select(
        "doc_id",
        F.col("leader.first_id").alias("class_id"),
        (F.col("copies") - 1 + or_zero("links")).alias("n_links"),
        or_zero("text_links").alias("n_text_links"),
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: BayesianJoin = DEFAULT_JOIN
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the minimum `doc_id`, with all its columns.

    Clusters match those of `cluster_similar_documents`, but links are not counted, so the cost of a large
    cluster is linear in its size. Documents without duplicates, which are the majority, are not shuffled.
    """

    def find_duplicates() -> DataFrame:
        search = _SimilaritySearch(documents, config)
        components = find_bucket_components(
            search.members,
            lambda assignments: search.verify(assignments).select("node", "root"),
            config.block_weight,
        )
        clusters = search.with_leaders(components).where(
            (F.col("copies") > 1) | F.isnotnull("component")
        )
        return search.by_row(clusters).select(
            F.struct("doc_id", "digest").alias("identity"), "kept"
        )

    duplicates = materialize_with_cleanup(documents.sparkSession, find_duplicates)
    doc_id = F.col("doc_id").cast("long")
    bloom_filter = BloomFilter(duplicates, F.col("identity.doc_id"))
    row_key = record(doc_id=doc_id, digest=_digest())
    candidates = bloom_filter.passed(documents, doc_id).select(
        row_key.alias("identity"), F.struct("*").alias("row")
    )
    drop_keys = duplicates.where(~F.col("kept")).select("identity").distinct()
    # Spark would push an anti join below the deduplication, sending all duplicates of a row to one task.
    flagged = candidates.dropDuplicates(["identity"]).join(
        drop_keys.withColumn("goes", F.lit(True)), "identity", "left"
    )
    return bloom_filter.stopped(documents, doc_id).union(
        flagged.where(F.isnull("goes")).select("row.*")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster and link counts for every document in the corpus."""
    return cluster_similar_documents(Corpus(spark, data_dir).documents)


class _SimilaritySearch:
    """Similarity search steps over nodes, each representing a distinct text with its MinHash signature."""

    def __init__(self, documents: DataFrame, config: BayesianJoin) -> None:
        def compute_signatures(texts: pa.Array) -> Columns:
            shingles = Words(texts).shingles(config.shingle_words)
            return shingles.lengths, config.banding.to_cells(
                config.banding.sign(shingles)
            )

        self._join = config
        self._texts = documents.select(
            F.col("doc_id").cast("long"), _digest().alias("digest"), "text"
        )
        self._rows = materialize(
            map_texts(
                self._texts, compute_signatures, "n_shingles bigint, signature binary"
            )
        )
        nodes = self._rows.groupBy("digest", "n_shingles", "signature")
        nodes = nodes.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        self._nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )

    @property
    def members(self) -> DataFrame:
        """LSH bucket memberships: one row per band for each node with at least one shingle."""
        buckets = F.explode(self._join.banding.buckets(F.col("signature"))).alias(
            "bucket"
        )
        return self._nodes.where(F.col("n_shingles") > 0).select(
            "node", "n_shingles", buckets
        )

    def verify(self, assignments: DataFrame) -> DataFrame:
        """Verify pairs per tile, returning each linked `node`, its minimum connected node (`root`) and link counts."""
        config = self._join

        def prune(tiles: pa.RecordBatch, pairs: np.ndarray) -> Columns:
            candidate_pairs = config.survivors(
                config.banding.from_cells(tiles["signature"]), pairs
            )
            return tiles.take(np.unique(candidate_pairs)).columns

        def compare_texts(tiles: pa.RecordBatch, pairs: np.ndarray) -> Columns:
            # Pruning again is cheaper than shuffling lists of pairs.
            pairs = config.survivors(
                config.banding.from_cells(tiles["signature"]), pairs
            )
            links = pairs[
                :,
                jaccard(Words(tiles["text"]).shingles(config.shingle_words), pairs)
                >= config.threshold,
            ]
            nodes = tiles["node"].to_numpy()
            copies = tiles["copies"].to_numpy()
            endpoints = links.reshape(-1)
            n_text_links = np.bincount(endpoints, minlength=len(nodes))
            n_links = np.bincount(
                endpoints, copies[links[::-1].reshape(-1)], len(nodes)
            ).astype(np.int64)
            return [
                col[n_text_links > 0]
                for col in (
                    nodes,
                    min_connected_nodes(nodes, links),
                    n_links,
                    n_text_links,
                )
            ]

        with_signatures = assignments.join(self._nodes, "node")
        candidates = self._with_texts(
            materialize(map_tiles(with_signatures, prune, with_signatures.schema))
        )
        return map_tiles(
            candidates,
            compare_texts,
            "node bigint, root bigint, links bigint, text_links bigint",
        )

    def near_consensus(self, clusters: DataFrame) -> DataFrame:
        """Return the nodes close enough to the consensus of their cluster (`home`) to form a clique.

        The consensus is the set of shingles found in a majority of the texts in the cluster's first block.
        Any other set would produce the same links, but require more comparisons.
        """
        shingle_size = self._join.shingle_words
        min_similarity = (1 + self._join.threshold) / 2

        def compute_consensus(tiles: pa.RecordBatch, _: np.ndarray) -> Columns:
            shingles = Words(tiles["text"]).shingles(shingle_size)
            tile_ids = tiles["tile"].to_numpy()
            results = []
            for rows in (
                np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)
            ):
                tile_shingles = np.concatenate(
                    [np.unique(shingles[row]) for row in rows]
                )
                unique_shingles, counts = np.unique(tile_shingles, return_counts=True)
                results.append(unique_shingles[2 * counts > len(rows)].tobytes())
            return np.unique(tile_ids), results

        def filter_near_consensus(batches: Batches) -> Iterator[Columns]:
            for batch in slice_text_batches(batches):
                shingles = Words(batch["text"]).shingles(shingle_size)
                consensus = RaggedArray.from_binary(batch["consensus"], np.int64)
                combined = RaggedArray.from_binary(
                    pa.concat_arrays([shingles.to_binary(), consensus.to_binary()]),
                    np.int64,
                )
                is_close = (
                    jaccard(combined, np.arange(len(combined)).reshape(2, -1))
                    > min_similarity
                )
                yield batch.filter(is_close).select(["node", "home"]).columns

        nodes = materialize(
            clusters.select("node", "home", "part", "weight").join(
                self._nodes.drop("signature"), "node"
            )
        )
        texts = materialize(
            self._with_texts(nodes).select("node", "home", "part", "weight", "text")
        )
        first_blocks = texts.where(F.col("part") == 0).withColumns(
            {"tile": F.col("home"), "side": F.lit(1)}
        )
        consensus_df = materialize(
            map_tiles(first_blocks, compute_consensus, "home bigint, consensus binary")
        )
        with_consensus = skew_join(
            texts, consensus_df.where(F.length("consensus") > 0), "home"
        )
        return map_batches(
            with_consensus, filter_near_consensus, "node bigint, home bigint"
        )

    def links_within(self, cliques: DataFrame) -> DataFrame:
        """Compute the equivalent of `verify` from group totals, since all members of a clique are linked."""
        members = cliques.join(self._nodes.select("node", "copies"), "node")
        totals = with_group_totals(
            members,
            ["clan"],
            root=F.min("node"),
            size=F.sum("copies"),
            texts=F.count("*"),
        )
        return totals.select(
            "node", "root", F.col("size") - F.col("copies"), F.col("texts") - 1
        )

    def with_leaders(self, components: DataFrame) -> DataFrame:
        """Return each node with its `component`, if any, and its cluster representative (`leader`)."""
        sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
        nodes = self._nodes.drop("signature")
        linked = with_group_totals(
            nodes.join(components, "node"), ["component"], leader=F.min(sort_key)
        )
        clusters = nodes.join(
            linked.select("node", "component", "leader"), "node", "left"
        )
        return clusters.withColumn("leader", F.coalesce("leader", sort_key))

    def by_row(self, clusters: DataFrame) -> DataFrame:
        """Join clustered nodes back to their document rows and flag the representatives as `kept`."""
        is_leader = F.col("doc_id").eqNullSafe(F.col("leader.first_id")) & (
            F.col("digest") == F.col("leader.digest")
        )
        return skew_join(
            self._rows.select("doc_id", "digest"), clusters, "digest"
        ).withColumn("kept", is_leader)

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        texts = BloomFilter(nodes, F.col("first_id")).passed(
            self._texts, F.col("doc_id")
        )
        return nodes.join(texts.drop("doc_id").dropDuplicates(["digest"]), "digest")


def _digest() -> Column:
    return text_digest(F.when(F.col("text").rlike(r"\S"), F.col("text")).otherwise(""))
