"""Backoff lookups that try several join keys at once, from most to least specific.

A level is a set of columns, and a row's context at that level is its values in those columns. The lookup table
is aggregated to one row per context before the join, so a frequent key never causes row fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize

Levels = Sequence[Sequence[str]]

CONTEXT = ("level", "context")


def with_contexts(df: DataFrame, levels: Levels) -> DataFrame:
    """Explode each row into one row per zero-based `level` whose `context` contains no nulls."""
    contexts = F.array(*map(_context, levels))
    return df.select("*", F.posexplode(contexts).alias(*CONTEXT)).where(
        F.col("context").isNotNull()
    )


def join_with_backoff(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    levels: Levels,
    priority: Column | None = None,
) -> DataFrame:
    """Left join each row of `df` to its best match in `lookup_df`, adding the match's `level` and value columns.

    `df` must be unique by `key`, and `lookup_df` must have one row per level and context. The match with the
    lowest `priority` value is selected, with ties broken by the earliest level. Unmatched rows get nulls.
    """
    lookup_df = materialize(lookup_df)
    payload = F.struct(*lookup_df.drop("context").columns)
    sort_key = F.col("level") if priority is None else F.struct(priority, "level")
    candidates = skew_join(
        with_contexts(df, levels).select(key, *CONTEXT), lookup_df, CONTEXT, bulky=True
    )
    best_matches = candidates.groupBy(key).agg(
        F.min_by(payload, sort_key).alias("_answer")
    )
    return df.join(best_matches, key, "left").select(*df.columns, "_answer.*")


def _context(level: Sequence[str]) -> Column:
    all_non_null = reduce(and_, map(F.isnotnull, level), F.lit(True))
    return F.when(
        all_non_null,
        F.array(*[F.col(name).cast("string") for name in level]).cast("array<string>"),
    )
