"""Fuzzy matching of strings that differ by one insertion, deletion or substitution.

Each string is expanded into patterns by replacing one character with a wildcard or inserting one
wildcard. Two strings are within edit distance 1 if and only if they share a pattern, so an equi-join
finds every match without comparing unrelated strings. Strings that share a pattern differ only at the
wildcard, so the alphabet size bounds their number and no pattern can become a hot key.

Patterns and strings are shuffled as fixed-width digests, and the strings are joined back to the few matches.
Space usage is therefore linear in string length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.identity import text_digest

# A pattern is hashed from this many characters around its wildcard plus digests of the rest, so a long
# string is not rescanned for every wildcard position. Every character still contributes to the hash.
_CHUNK_LENGTH = 128


def explode_edit_patterns(df: DataFrame, column: str) -> DataFrame:
    """Return one row per 128-bit `pattern` hash of each string, with the string's digest as `key`."""
    text = F.col("text")
    start = F.col("start")
    replaced_chars = F.col("replaces")
    wildcard_pos = F.col("blank")
    chunks = (
        df.select(F.col(column).alias("text"), text_digest(column).alias("key"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.length(text), F.lit(_CHUNK_LENGTH))),
        )
        .withColumn("replaces", F.explode(F.lit([0, 1])))
        .select(
            "key",
            "replaces",
            _digest(F.left(text, start)).alias("before"),
            F.substr(text, start + 1, replaced_chars + _CHUNK_LENGTH - 1).alias(
                "stretch"
            ),
            _digest(F.substr(text, start + replaced_chars + _CHUNK_LENGTH)).alias(
                "after"
            ),
        )
        .where(F.length("stretch") >= replaced_chars)
    )
    parts = [
        "before",
        F.left("stretch", wildcard_pos),
        F.substr("stretch", wildcard_pos + replaced_chars + 1),
        "after",
    ]
    pattern = F.struct(
        F.xxhash64(*parts).alias("high"),
        F.xxhash64(*reversed(parts), wildcard_pos).alias("low"),
    )
    exploded = chunks.withColumn(
        "blank", F.explode(F.sequence(F.lit(0), F.length("stretch") - replaced_chars))
    )
    return exploded.select("key", pattern.alias("pattern"))


def one_edit_matches(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the string pairs within edit distance 1. Each input must have a single column of distinct values.

    Only half of each pattern hash is shuffled; a Levenshtein check on each pair removes the rare collisions.
    """
    (query_col,), (match_col,) = query_df.columns, reference_df.columns
    left = explode_edit_patterns(query_df, query_col).select(
        "pattern.high", F.col("key").alias("query_key")
    )
    right = explode_edit_patterns(reference_df, match_col).select(
        "pattern.high", F.col("key").alias("match_key")
    )
    # Force a sort-merge join: Spark estimates sizes before the explode and would broadcast too much data.
    key_pairs = left.hint("merge").join(right, "high").drop("high").distinct()
    pairs = key_pairs.join(
        query_df.withColumn("query_key", text_digest(query_col)), "query_key"
    )
    pairs = pairs.join(
        reference_df.withColumn("match_key", text_digest(match_col)), "match_key"
    )
    return pairs.select(query_col, match_col).where(
        F.levenshtein(query_col, match_col, 1) >= 0
    )


def best_neighbours(df: DataFrame, column: str, rank: Column) -> DataFrame:
    """Link distinct strings to the `neighbour` with the lowest `rank` among those sharing each pattern.

    `neighbour` is the full row as a struct. These edges give the same connected components as all
    single-edit pairs, but each clique needs only one edge per string instead of one per pair.
    """
    keys_by_pattern = (
        explode_edit_patterns(df, column)
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
    )
    cliques = keys_by_pattern.where(F.size("keys") > 1).select("keys").distinct()
    members = cliques.select(
        text_digest(F.to_json("keys")).alias("_clique"), F.explode("keys").alias("_key")
    )
    best_row = F.min_by(F.struct(*df.columns), rank).over(Window.partitionBy("_clique"))
    edges = df.join(members, text_digest(column) == F.col("_key")).select(
        *df.columns, best_row.alias("neighbour")
    )
    return edges.where(F.col("neighbour")[column] != F.col(column)).distinct()


def _digest(text: Column) -> Column:
    return F.when(text == "", "").otherwise(F.sha2(text, 256))
