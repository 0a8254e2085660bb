"""A DataFrame-based Bloom filter that avoids shuffling rows that cannot match in a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sizing import fits_broadcast
from tillroll.operators.skew import skew_join, is_tiny_lookup
from tillroll.scratch import materialize

DEFAULT_SLOTS = 1 << 20
# Smaller than the default because one query plan may contain several `bloom_semi_join` filters.
_LOOKUP_SLOTS = 1 << 19
_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Separates rows whose key may be in `members` from rows whose key is definitely not.

    Each key sets four bits in one of `slots` 64-bit words, so the broadcast is at most
    `slots` rows of 16 bytes regardless of the number of members. The false positive rate is about 1%
    at five members per slot and rises with the load, but there are never false negatives.
    `members` is re-evaluated on every use, so it should be cheap to read.
    """

    def __init__(
        self, members: DataFrame, key: Column, slots: int = DEFAULT_SLOTS
    ) -> None:
        self._slots = slots
        words = members.groupBy(self._slot(key).alias("_slot")).agg(
            F.bit_or(self._bits(key)).alias("_bits")
        )
        self._words = F.broadcast(words)

    def passed(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose key is a member, plus any false positives."""
        return rows.join(self._words, self._may_hold(key), "left_semi")

    def stopped(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows the filter rejects, whose keys are definitely not members."""
        return rows.join(self._words, self._may_hold(key), "left_anti")

    def _may_hold(self, key: Column) -> Column:
        missing_bits = F.bitwise_not(self._words["_bits"]).bitwiseAND(self._bits(key))
        return (self._slot(key) == self._words["_slot"]) & (missing_bits == 0)

    def _slot(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._slots))

    @staticmethod
    def _bits(key: Column) -> Column:
        positions = [
            F.shiftrightunsigned(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        ]
        return reduce(
            Column.bitwiseOR,
            [
                F.call_function("shiftleft", F.lit(1).cast("long"), pos)
                for pos in positions
            ],
        )


def bloom_semi_join(
    rows: DataFrame, lookup_df: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Semi-join `rows` to `lookup_df` on all the lookup's columns. `lookup_df` should be cheap to read.

    Unless a broadcast is guaranteed, only rows that pass a Bloom filter are shuffled.
    """
    candidates = (
        bloom_prefilter(rows, lookup_df)
        if _should_use_bloom_filter(rows, lookup_df)
        else rows
    )
    return skew_join(
        candidates,
        lookup_df,
        lookup_df.columns,
        "left_semi",
        nulls_match=nulls_match,
        probe=rows,
    )


def bloom_anti_join(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows that `bloom_semi_join` drops, at the same shuffle cost. Both inputs should be cheap to read."""
    if not _should_use_bloom_filter(rows, lookup_df):
        return skew_join(rows, lookup_df, lookup_df.columns, "left_anti")
    key = _join_key_hash(rows, lookup_df)
    bloom_filter = BloomFilter(lookup_df, key, _LOOKUP_SLOTS)
    false_positives = skew_join(
        bloom_filter.passed(rows, key),
        lookup_df,
        lookup_df.columns,
        "left_anti",
        probe=rows,
    )
    return bloom_filter.stopped(rows, key).unionByName(false_positives)


def bloom_prefilter(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows that `bloom_semi_join` keeps, plus any false positives, without shuffling `rows`."""
    key = _join_key_hash(rows, lookup_df)
    return BloomFilter(lookup_df, key, _LOOKUP_SLOTS).passed(rows, key)


def bloom_anti_join_on_key(
    rows: DataFrame, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Return rows whose `key` is not in the single-column `lookup_df`, shuffling only those that pass a Bloom filter."""
    lookup_df = materialize(lookup_df.toDF("key").distinct())
    bloom_filter = BloomFilter(lookup_df, F.col("key"))
    keyed = rows.select(key.alias("key"), F.struct("*").alias("row"))
    candidates = materialize(bloom_filter.passed(keyed, F.col("key")))
    false_positives = skew_join(
        candidates, lookup_df, "key", "left_anti", nulls_match=True
    )
    return (
        bloom_filter.stopped(keyed, F.col("key"))
        .unionByName(false_positives)
        .select("row.*")
    )


def _should_use_bloom_filter(rows: DataFrame, lookup_df: DataFrame) -> bool:
    return not (is_tiny_lookup(lookup_df) or fits_broadcast(rows))


def _join_key_hash(rows: DataFrame, lookup_df: DataFrame) -> Column:
    return F.xxhash64(
        *[
            F.col(name).try_cast(rows.schema[name].dataType)
            for name in lookup_df.columns
        ]
    )
