"""Small synthetic test corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a b c d",
    "\x00 nul and no break spaces",
    "İstanbul ΣΊΣΥΦΟΣ straße é 😀😀 漢字かな",
    "!!! ??? 123 ...",
    "word " * 300,
    "x" * 100_000,
    "one",
]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "_bits _lane _slot a.b at digest hash ids key kept node rank row score seed spans start stream weight words"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidentally repeated phrases."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def replace_words(rng: random.Random, text: str, positions: Iterable[int]) -> str:
    """Replace the words at the given positions with random words."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = generate_text(rng, 1)
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(list(rows), schema).coalesce(3).withColumns(extra_columns)
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """The odd texts, then a repeated row, an id with two texts, and a row without an id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=first_id))
    return [
        *rows,
        rows[4],
        (rows[3][0], "another text under the same id"),
        (None, "a text without an id"),
    ]


def make_skewed_documents(
    spark: SparkSession, count: int, repeated_id: int | None
) -> DataFrame:
    """Create short documents across many partitions, where every third row is identical."""
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(repeated_id).cast("int")
    return spark.range(count, numPartitions=32).select(
        doc_id.alias("doc_id"), F.lit("a short text").alias("text")
    )


def shingles(text: str | None, size: int = 5) -> frozenset[tuple]:
    tokens = [word.decode().lower() for word in (text or "").encode().split()]
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    )


def jaccard_similarity(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if left or right
        else 1.0
    )


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node in `range(n_nodes)`."""
    component_by_node = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for member in merged:
                component_by_node[member] = merged
    return component_by_node
