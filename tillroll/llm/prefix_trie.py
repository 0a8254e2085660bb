"""Build a prefix trie of conversations and compute the tokens saved by sharing prefixes.

Each conversation is encoded as a *path*: the concatenated digests of its turns. In sorted order, the paths
under any node are contiguous, and adjacent paths diverge at the depth of their longest common prefix. A
union-find over the edges between adjacent paths, deepest first, therefore builds the trie bottom-up: each
merge of two components is a branching node.

The sorted paths are range-partitioned, and each range builds its own forest. Only the ancestors of its first
and last path can extend into another range. All other nodes are finalized immediately and contracted into
the aggregates of those few open nodes. The contracted forests of adjacent ranges are then merged in the same
way, with bounded fan-in, until one remains. No task has to hold all children of a node or all turns of a
long conversation: long paths are split into sections, which `trie_sections` merges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.llm.trie_sections import (
    SUBTREE_TOTAL_COLUMNS,
    DIGEST_BYTES,
    merge_sections,
)
from tillroll.operators import union_all
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.sizing import shuffle_partitions
from tillroll.operators.skew import skew_join, find_hot_keys
from tillroll.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROWS_AT_A_TIME = 8192
_IDS_PER_LIST_BITS = 12
_TURN_ORDER = ("turn", "role", "text")
_AGGREGATE_COLUMNS = ("conv_id", "n_convs", *SUBTREE_TOTAL_COLUMNS)
_PROPAGATED_COLUMNS = ("path", "words", *_AGGREGATE_COLUMNS, "was_open")
# A forest holds finalized nodes, which have a `depth`, and open nodes, which have a `path` and a range position (`place`).
# A finalized node represents a chain: the node and its single-child ancestors, each with an entry in `saved`.
_FOREST_COLUMN_TYPES = {
    **dict.fromkeys((*_AGGREGATE_COLUMNS, "depth", "parent_conv_id"), "bigint"),
    "saved": "array<bigint>",
    "key": "binary",
    "parent_key": "binary",
    "was_open": "boolean",
    "range": "int",
    "place": "int",
    "path": "binary",
    "words": "array<int>",
}


class PrefixTrie(NamedTuple):
    """The `nodes` of a trie, plus `endings`, which maps each `conv_id` to the `key` of its terminal node."""

    nodes: DataFrame
    endings: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, `role` and `text`. A node's id and depth identify its last turn.

    Turns are ordered by `turn` (nulls first), then by role and text. A null role or text becomes an empty string,
    and duplicate rows count as separate turns. Rows with a null `conv_id` are dropped. A conversation too large
    for one partition is numbered across multiple tasks.
    """
    coalesced_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    turns = turns.where(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"), "turn", *coalesced_cols
    )
    hot_keys = find_hot_keys(turns, ["conv_id"])
    if hot_keys is None:
        return _number_turns_by_window(turns)
    is_hot = F.xxhash64("conv_id") == F.col("_key_hash")
    regular_turns, skewed_turns = (
        turns.join(hot_keys, is_hot, how) for how in ("left_anti", "left_semi")
    )
    return _number_turns_by_window(regular_turns).union(
        _number_turns_by_range(skewed_turns)
    )


def build_prefix_trie(
    turns: DataFrame,
    extra_conv_ids: DataFrame | None = None,
    fan_in: int = 64,
    section_turns: int = 1024,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, after preparing `turns` with `number_turns`.

    A node's members are the conversations that start with its prefix. Each node has these columns:

    | Column | Meaning |
    | --- | --- |
    | `conv_id`, `depth` | Its smallest member id and prefix length, which together identify it. The root has depth 0. |
    | `parent_conv_id` | The `conv_id` of its parent; null for the root. |
    | `n_convs`, `n_children` | Its member count and child count. |
    | `n_leaves` | The number of leaves in its subtree, which includes the node itself. |
    | `saved_tokens` | The sum over its subtree of each node's last-turn word count times `n_convs - 1`. |
    | `key` | The join key for `endings`; null only where no conversation ends. |

    Other columns are ignored, and input without conversations yields no nodes, not even a root. Texts and
    conversations may have any length: once ordered, turns are shuffled in sections, at 20 bytes per turn.

    Args:
        extra_conv_ids: The `conv_id` of conversations to include even without turns, in which case they end at the root.
        fan_in: The number of contracted forests merged per task. Does not affect the result.
        section_turns: The maximum number of turns stored in one row. Does not affect the result.
    """
    return build_trie_from_numbered_turns(
        number_turns(turns), extra_conv_ids, fan_in, section_turns
    )


def build_trie_from_numbered_turns(
    turns: DataFrame,
    extra_conv_ids: DataFrame | None = None,
    fan_in: int = 64,
    section_turns: int = 1024,
) -> PrefixTrie:
    """Like `build_prefix_trie`, for turns in the format returned by `number_turns`: no nulls and no gaps in `depth`.

    Texts are hashed map-side and never shuffled.
    """
    if fan_in < 2:
        raise ValueError("Forests are merged at least two at a time")
    if section_turns < 1:
        raise ValueError("A section holds at least one turn")
    sections = materialize(_build_sections(turns, extra_conv_ids, section_turns))
    nodes, endings = merge_sections(
        sections, section_turns, partial(_build_nodes, fan_in=fan_in)
    )
    return PrefixTrie(
        nodes,
        endings.select(
            "conv_id", F.unhex(F.sha2("path", 256)).substr(1, DIGEST_BYTES).alias("key")
        ),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Replace each node's `key` with `ends_sha256`, the SHA-256 of the sorted, comma-separated ids that end there.

    Up to a size limit, a node's ids are collected into one list and hashed. Above it, they are hashed incrementally.
    """
    hot_keys = (
        trie.endings.groupBy("key")
        .count()
        .where(F.col("count") > 1 << _IDS_PER_LIST_BITS)
        .select("key")
    )
    if hot_keys.isEmpty():
        digests = _compute_collected_digests(trie.endings)
    else:
        flagged = skew_join(
            trie.endings,
            materialize(hot_keys.withColumn("is_crowded", F.lit(True))),
            "key",
            "left",
        )
        digests = _compute_collected_digests(flagged.where(F.isnull("is_crowded")))
        digests = digests.union(_compute_streamed_digests(flagged.where("is_crowded")))
    keyed_nodes = trie.nodes.where(F.isnotnull("key")).join(digests, "key", "left")
    nodes = trie.nodes.where(F.isnull("key")).unionByName(
        keyed_nodes, allowMissingColumns=True
    )
    return nodes.withColumn(
        "ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256))
    ).drop("key", "ends")


def _concat_sorted_ids() -> Column:
    return F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )


def _compute_collected_digests(endings: DataFrame) -> DataFrame:
    return endings.groupBy("key").agg(F.sha2(_concat_sorted_ids(), 256).alias("ends"))


def _compute_streamed_digests(endings: DataFrame) -> DataFrame:
    """Serialize ids into chunks in parallel, then hash each key's chunks in order, since SHA-256 is sequential."""

    def iter_digests(batches: Batches) -> Iterator[tuple[bytes, str]]:
        for key, chunks in groupby(_rows(batches), itemgetter("key")):
            digest = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield key, digest.hexdigest()

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        return (
            list(zip(*rows, strict=True))
            for rows in batched(iter_digests(batches), _ROWS_AT_A_TIME)
        )

    chunk_index = F.shiftright("conv_id", _IDS_PER_LIST_BITS).alias("stretch")
    id_chunks = endings.groupBy("key", chunk_index).agg(
        _concat_sorted_ids().alias("ids")
    )
    return map_batches(
        id_chunks.repartition("key").sortWithinPartitions("key", "stretch"),
        hash_partition,
        "key binary, ends string",
    )


def _number_turns_by_window(turns: DataFrame) -> DataFrame:
    window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    return turns.select(
        "conv_id",
        F.row_number().over(window).cast("long").alias("depth"),
        "role",
        "text",
    )


def _number_turns_by_range(turns: DataFrame) -> DataFrame:
    """Number turns by range. Duplicates would skew one partition, so count them first and expand them in parallel."""
    turn_counts = materialize(
        turns.groupBy("conv_id", *_TURN_ORDER).agg(F.count("*").alias("copies"))
    )
    running_totals = with_running_totals(
        turn_counts, _TURN_ORDER, ["conv_id"], last=F.col("copies")
    )
    starts = F.sequence(
        F.col("last") - F.col("copies") + 1, "last", F.lit(_ROWS_AT_A_TIME)
    )
    n_partitions = shuffle_partitions(turns.sparkSession)
    chunks = running_totals.withColumn("start", F.explode(starts)).repartition(
        n_partitions, "conv_id", "start"
    )
    depths = F.sequence("start", F.least("last", F.col("start") + _ROWS_AT_A_TIME - 1))
    return chunks.select("conv_id", F.explode(depths).alias("depth"), "role", "text")


def _build_sections(
    turns: DataFrame, extra_conv_ids: DataFrame | None, section_turns: int
) -> DataFrame:
    """Return the `path` and per-turn word counts (`words`) for each `section` of each conversation."""
    serialized_turn = F.concat_ws(":", F.octet_length("role"), "role", "text")
    digest = F.substring(F.sha2(serialized_turn, 256), 1, 2 * DIGEST_BYTES).alias(
        "digest"
    )
    step = F.struct(
        "depth", digest, F.regexp_count("text", F.lit(_WORD_PATTERN)).alias("words")
    ).alias("step")
    steps = turns.select(
        "conv_id", F.expr(f"(depth - 1) div {section_turns}").alias("section"), step
    )
    if extra_conv_ids is not None:
        non_null_ids = extra_conv_ids.where(F.isnotnull("conv_id"))
        steps = steps.union(
            non_null_ids.select(F.col("conv_id").cast("long"), F.lit(0), F.lit(None))
        )
    steps = steps.groupBy("conv_id", "section").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    return steps.select(
        "conv_id",
        "section",
        F.unhex(F.array_join("steps.digest", "")).alias("path"),
        "steps.words",
    )


def _build_nodes(paths: DataFrame, fan_in: int) -> DataFrame:
    """Sort the distinct paths, build a forest per range partition, and merge the forests into one trie."""
    agg_exprs = (
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in SUBTREE_TOTAL_COLUMNS),
    )
    terminal_nodes = (
        paths.groupBy("path", "words")
        .agg(*agg_exprs)
        .withColumn("was_open", F.lit(False))
    )
    partitioned = (
        terminal_nodes.repartitionByRange("path")
        .sortWithinPartitions("path")
        .withColumn("range", F.spark_partition_id())
    )

    forests = [_grow(partitioned, is_last=False)]
    last_range = forests[0].agg(F.max("range")).first()[0] or 0
    is_last = False
    while not is_last:
        last_range //= fan_in
        is_last = last_range == 0
        open_nodes = (
            forests[-1].where(F.isnotnull("path")).withColumnRenamed("range", "part")
        )
        regrouped = open_nodes.withColumn("range", F.floor(F.col("part") / fan_in))
        # A single partition is safe: the last merge also reads the open nodes of at most `fan_in` forests.
        regrouped = (
            regrouped.repartition(1)
            if is_last
            else regrouped.repartition(last_range + 1, "range")
        )
        forests.append(
            _grow(regrouped.sortWithinPartitions("range", "part", "place"), is_last)
        )
    return _explode_chains(
        _resolve_parent_ids(union_all(forests).where(F.isnotnull("depth")))
    )


def _resolve_parent_ids(chains: DataFrame) -> DataFrame:
    """Fill in `parent_conv_id` for chains finalized while their parent was still open. There are few such parents."""
    parents = materialize(
        chains.where("was_open")
        .select("key", "conv_id")
        .toDF("parent_key", "parent_conv_id")
    )
    resolved = skew_join(chains.drop("parent_conv_id"), parents, "parent_key")
    return chains.where(F.isnull("parent_key")).unionByName(resolved)


def _explode_chains(chains: DataFrame) -> DataFrame:
    is_bottom = F.col("height") == 0
    is_top = F.col("height") == F.col("length") - 1
    with_length = chains.select("*", F.size("saved").alias("length"))
    return with_length.select(
        "*", F.posexplode("saved").alias("height", "saved_here")
    ).select(
        "conv_id",
        (F.col("depth") - F.col("height")).alias("depth"),
        F.when(is_top, F.col("parent_conv_id"))
        .otherwise(F.col("conv_id"))
        .alias("parent_conv_id"),
        "n_convs",
        F.when(is_bottom, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        F.col("saved_here").alias("saved_tokens"),
        F.when(is_bottom, F.col("key")).alias("key"),
    )


@dataclass(slots=True)
class _Node:
    """A terminal or branching node with its partial aggregates.

    `n_leaves` and `saved_tokens` do not yet include the node itself. `children` are the rows that still need its id.
    """

    path: bytes
    words: Sequence[int]
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    was_open: bool = False
    opens_left: bool = False
    opens_right: bool = False
    children: list[dict] = field(default_factory=list)

    @property
    def key(self) -> bytes:
        return hashlib.sha256(self.path).digest()[:DIGEST_BYTES]

    def add(
        self,
        conv_id: int | None,
        n_convs: int,
        n_children: int,
        n_leaves: int,
        saved_tokens: int,
    ) -> None:
        if n_convs:
            self.conv_id = min(self.conv_id, conv_id) if self.n_convs else conv_id
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens


class _Forest:
    """Merges consecutive nodes under one root. `finished` holds the rows of nodes that later merges cannot affect."""

    def __init__(self, nodes: list[_Node], is_whole: bool) -> None:
        self.finished: list[dict] = []
        self._left: list[_Node] = []
        self._right: list[_Node] = []
        for node in nodes:
            node.opens_left, node.opens_right = (
                node is nodes[0] and not is_whole,
                node is nodes[-1] and not is_whole,
            )
        self._leave(self._unite(nodes), parent=None)

    @property
    def contracted(self) -> list[_Node]:
        """The open nodes, ordered from the first path up to the root and down to the last path."""
        return [node for node in (*self._left, *reversed(self._right)) if node.n_convs]

    def _unite(self, nodes: list[_Node]) -> _Node:
        prefix_lengths = [
            _count_common_prefix_turns(prev.path, curr.path)
            for prev, curr in pairwise(nodes)
        ]
        leaders = list(range(len(nodes)))
        subtree_roots = list(nodes)

        def find(index: int) -> int:
            while leaders[index] != index:
                leaders[index] = leaders[leaders[index]]
                index = leaders[index]
            return index

        for edge in sorted(
            range(len(prefix_lengths)), key=prefix_lengths.__getitem__, reverse=True
        ):
            left, right = find(edge), find(edge + 1)
            leaders[right] = left
            subtree_roots[left] = self._merge(
                subtree_roots[left], subtree_roots[right], prefix_lengths[edge]
            )
        return subtree_roots[0]

    def _merge(self, left: _Node, right: _Node, depth: int) -> _Node:
        """Merge two components and return their branching node. Either root may already be that node."""
        node = (
            left
            if len(left.words) == depth
            else _Node(left.path[: depth * DIGEST_BYTES], left.words[:depth])
        )
        if node is not left:
            self._leave(left, node)
        if len(right.words) == depth:
            node.add(*(getattr(right, name) for name in _AGGREGATE_COLUMNS))
            node.children += right.children
            node.was_open |= right.was_open
        else:
            self._leave(right, node)
        node.opens_left, node.opens_right = left.opens_left, right.opens_right
        return node

    def _leave(self, node: _Node, parent: _Node | None) -> None:
        """Handle a node after its last merge in this forest: retain it if it is open, otherwise finalize it."""
        if node.opens_left or node.opens_right:
            key = node.key
            for child in node.children:
                child["parent_key"] = key
            node.was_open, node.children = True, []
            (self._left if node.opens_left else self._right).append(node)
        else:
            self._finish(node, parent)

    def _finish(self, node: _Node, parent: _Node | None) -> None:
        """Emit a row for the chain from the node up to its parent (exclusive), or up to the root if it has none."""
        for child in node.children:
            child["parent_conv_id"] = node.conv_id
        word_counts = node.words[len(parent.words) :] if parent else [0, *node.words]
        saved_tokens = [
            node.saved_tokens + (node.n_convs - 1) * total
            for total in accumulate(reversed(word_counts))
        ]
        row = {
            name: getattr(node, name)
            for name in ("conv_id", "n_convs", "n_children", "key", "was_open")
        }
        row |= {
            "depth": len(node.words),
            "n_leaves": node.n_leaves or 1,
            "saved": saved_tokens,
        }
        self.finished.append(row)
        if parent:
            parent.add(node.conv_id, node.n_convs, 1, row["n_leaves"], saved_tokens[-1])
            parent.children.append(row)


def _grow(nodes: DataFrame, is_last: bool) -> DataFrame:
    """Build the forest for each `range` from its nodes, which must already be sorted."""

    def build_forests(batches: Batches) -> Iterator[Columns]:
        for range_id, rows in groupby(_rows(batches), itemgetter("range")):
            for output_rows in batched(
                _iter_forest_rows(range_id, rows, is_last), _ROWS_AT_A_TIME
            ):
                yield [
                    [row.get(name) for row in output_rows]
                    for name in _FOREST_COLUMN_TYPES
                ]

    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in _FOREST_COLUMN_TYPES.items()
    )
    return materialize(
        map_batches(nodes.select("range", *_PROPAGATED_COLUMNS), build_forests, schema)
    )


def _iter_forest_rows(
    number: int, rows: Iterator[dict], is_last: bool
) -> Iterator[dict]:
    """Yield the forest rows of one range, processing its nodes in batches and contracting after each batch."""
    contracted: list[_Node] = []
    for batch in batched(map(itemgetter(*_PROPAGATED_COLUMNS), rows), _ROWS_AT_A_TIME):
        forest = _Forest([*contracted, *(_Node(*row) for row in batch)], is_whole=False)
        yield from forest.finished
        contracted = forest.contracted
    if is_last:
        yield from _Forest(contracted, is_whole=True).finished
    else:
        for position, node in enumerate(contracted):
            yield {"range": number, "place": position} | {
                name: getattr(node, name) for name in _PROPAGATED_COLUMNS
            }


def _count_common_prefix_turns(path: bytes, other: bytes) -> int:
    offset, end = 0, min(len(path), len(other))
    while (
        offset < end
        and path[offset : offset + DIGEST_BYTES]
        == other[offset : offset + DIGEST_BYTES]
    ):
        offset += DIGEST_BYTES
    return offset // DIGEST_BYTES


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
