"""Apriori-style frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit: three copies of one receipt with a hundred items would make it
enumerate 2^100 itemsets. Here a basket generates a candidate only if it contains two frequent itemsets
that differ in just their last item, and candidate counts are aggregated map-side before any shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import union_all
from tillroll.operators.ranking import top_k
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize

# Baskets with more distinct items than this are considered oversized.
_MAX_CANDIDATE_ITEMS = 1000
# Approximate number of a basket's items that one task pairs with the rest of the basket.
_ITEMS_PER_SALT_BUCKET = 200

_ITEMSET_KEY = ["stem", "item"]


def frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_support: Fraction, min_baskets: int = 1
) -> DataFrame:
    """Return the sorted `items`, `baskets`, `support` and `lift` of each frequent itemset of size 2 to `max_size`.

    `basket_items` has `basket` and `item` columns; duplicates are ignored. An itemset is frequent if it
    appears in at least `min_baskets` baskets and in at least the fraction `min_support` of all baskets.

    Up to `threshold - 1` oversized baskets are excluded from candidate generation and used only for support
    counting. They are too few to make an itemset frequent on their own, so the result is still exact.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    sizes = basket_items.groupBy("basket").count()
    basket_count, oversized_count = sizes.agg(
        F.count("*"), F.count_if(F.col("count") > _MAX_CANDIDATE_ITEMS)
    ).first()
    threshold = max(min_baskets, math.ceil(basket_count * min_support), 1)
    excluded_count = min(oversized_count, threshold - 1)

    large_baskets = materialize(sizes.where(F.col("count") > _ITEMS_PER_SALT_BUCKET))
    num_salts = F.coalesce(
        F.ceil(F.col("count") / _ITEMS_PER_SALT_BUCKET), F.lit(1)
    ).alias("lanes")
    candidates = skew_join(basket_items, large_baskets, "basket", "left").select(
        "basket", num_salts, _empty_itemset().alias("stem"), "item"
    )
    if excluded_count:
        excluded_baskets = materialize(
            top_k(large_baskets, [F.desc("count"), "basket"], excluded_count).select(
                "basket"
            )
        )
        candidates = skew_join(
            candidates, excluded_baskets, "basket", "left_anti", probe=basket_items
        )
        excluded_items = materialize(
            skew_join(basket_items, excluded_baskets, "basket", "left_semi")
        )

    levels = []
    for size in range(1, max_size + 1):
        counts = candidates.groupBy(_ITEMSET_KEY).agg(F.count("*").alias("baskets"))
        if excluded_count:
            counts = _add_support_counts(
                materialize(
                    counts.where(F.col("baskets") >= threshold - excluded_count)
                ),
                excluded_items,
            )
        levels.append(materialize(counts.where(F.col("baskets") >= threshold)))
        if size < max_size:
            candidates = _grow(
                materialize(
                    skew_join(candidates, levels[-1], _ITEMSET_KEY, "left_semi")
                )
            )
    itemsets = union_all(levels).select(_items().alias("items"), "baskets")
    return _with_lift(itemsets.withColumn("support", F.col("baskets") / basket_count))


def _grow(occurrences: DataFrame) -> DataFrame:
    """Generate the candidate `stem + a + b` from a basket's frequent itemsets `stem + a` and `stem + b`.

    The self-join is salted to split large baskets: each `a` goes to one salt bucket and each `b` is replicated to all.
    """
    salt = F.pmod(F.xxhash64("item"), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    replicated = occurrences.select(
        "basket", "stem", all_salts.alias("lane"), F.col("item").alias("later")
    )
    pairs = (
        occurrences.withColumn("lane", salt)
        .hint("merge")
        .join(replicated, ["basket", "stem", "lane"])
    )
    return pairs.where(F.col("item") < F.col("later")).select(
        "basket", "lanes", _items().alias("stem"), F.col("later").alias("item")
    )


def _add_support_counts(itemsets: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Increase each itemset's `baskets` by the number of baskets in `basket_items` that contain all its items."""
    members = itemsets.select(*_ITEMSET_KEY, F.explode(_items()).alias("member"))
    supporting_baskets = (
        skew_join(members, basket_items.withColumnRenamed("item", "member"), "member")
        .groupBy(*_ITEMSET_KEY, "basket")
        .count()
        .where(F.col("count") > F.size("stem"))
        .select(*_ITEMSET_KEY, F.lit(1).alias("baskets"))
    )
    return (
        itemsets.unionByName(supporting_baskets)
        .groupBy(_ITEMSET_KEY)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _items() -> Column:
    return F.array_append("stem", F.col("item"))


def _empty_itemset() -> Column:
    return F.slice(F.array("item"), 1, 0)


def _with_lift(itemsets: DataFrame) -> DataFrame:
    """Return multi-item itemsets with their `lift`: support divided by the product of their items' supports."""
    members = itemsets.withColumn("item", F.explode("items"))
    item_supports = members.where(F.size("items") == 1).select(
        "item", F.col("support").alias("item_support")
    )
    return (
        skew_join(members.where(F.size("items") > 1), item_supports, "item")
        .groupBy(itemsets.columns)
        .agg((F.col("support") / F.product("item_support")).alias("lift"))
    )
