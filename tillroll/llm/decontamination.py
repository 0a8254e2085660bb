"""Benchmark contamination detection using spaced seeds, which tolerate word substitutions.

A mask such as `###-#--##` hashes the words at `#` positions and ignores those at `-` positions. Training
documents and benchmark items are hashed at every position with every mask and joined on the hash. Each
candidate match is then verified by comparing the surrounding words. The masks are lossless in the sense of
Burkhardt and Kärkkäinen, "Better Filtering with Gapped q-Grams" (2003): for any allowed set of
substitutions, at least one mask placement avoids all of them.

Only built-in Spark expressions are used. Document seeds are checked map-side against a Bloom filter of
the benchmark seeds, so only candidate matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import as_column
from tillroll.functions.identity import text_digest
from tillroll.functions.measures import record
from tillroll.llm.corpus import Corpus
from tillroll.operators.sieve import BloomFilter, bloom_anti_join_on_key
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize

# Unicode blocks for scripts written without spaces: Thai to Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]\p{{M}}*+"


def _compared_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _is_lossless(masks: Sequence[str], width: int, substitutions: int) -> bool:
    placements = [
        {shift + offset for offset in _compared_offsets(mask)}
        for mask in masks
        for shift in range(width - len(mask) + 1)
    ]
    mismatch_sets = combinations(range(width), substitutions)
    return all(
        any(placement.isdisjoint(mismatches) for placement in placements)
        for mismatches in mismatch_sets
    )


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks guaranteed to detect every overlap.

    Attributes:
        window: Number of consecutive words that must align between a benchmark item and a document.
            A shorter item uses its full length as the window, with no minimum.
        substitutions: Maximum mismatched words per window. Scaled proportionally for shorter items, rounded down.
        shortest_item: Minimum item length, in words, that counts as contamination. Shorter items are still detected
            and reported, but are indistinguishable from common phrases. Set to 1 to count every item.
        masks: Masks used for a full-length window.
        lighter_masks: Fallback masks for items too short for `masks`. The first lossless one is used.
        sieve_slots: Limits the size of the broadcast Bloom filter without affecting results. The default suits
            benchmarks of up to ten million words.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 5
    masks: tuple[str, ...] = ("####-##", "###-#--##")
    lighter_masks: tuple[str, ...] = ("##-##", "####", "###", "##", "#")
    sieve_slots: int = 1 << 22

    def __post_init__(self) -> None:
        for width in range(1, self.window + 1):
            self.masks_for(width)

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return a lossless set of masks for windows of `width` words."""
        fallbacks = [(mask,) for mask in self.lighter_masks if width < self.window]
        for masks in (self.masks, *fallbacks):
            if _is_lossless(masks, width, self.substitutions * width // self.window):
                return masks
        raise ValueError(f"The masks would miss some windows of {width} words")


DEFAULT_SEEDS = SpacedSeeds()


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per alignment between a document and a benchmark item, including short items.

    Words are case-insensitive runs of letters and digits; in scripts without spaces, each character is a word.
    The matching windows span `start_word` to `end_word` (exclusive) in `doc_id` and begin at `item_start_word`
    in `item_id`. `substitutions` is the lowest mismatch count among those windows.

    Null texts, empty texts and empty tables produce no overlaps. Rows with the same ID, including null, are
    reported together. Other columns are ignored. All words of a text are held in memory at once, at about
    100 bytes per word.
    """
    items = _hash_words(benchmark, "item_id").withColumn(
        "width", F.least(F.size("words"), F.lit(seeds.window))
    )
    items = materialize(items.where(F.size("words") > 0))
    # Hash documents only with the masks required by at least one benchmark item.
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        seeds.window
    ]
    mask_widths = {(mask, width) for width in widths for mask in seeds.masks_for(width)}
    masks = sorted({mask for mask, _ in mask_widths})
    max_lookback = max(width - len(mask) for mask, width in mask_widths)
    reach = range(-max_lookback, seeds.window)

    mask_conditions = {
        mask: F.col("width").isin([width for m, width in mask_widths if m == mask])
        for mask in masks
    }
    item_seeds = _slice_seed_context(
        _explode_seeds(items, mask_conditions), "item", reach
    )
    item_seeds = materialize(
        item_seeds.withColumn(
            "phrase", text_digest(F.to_json(F.struct("seed", "width", "item_context")))
        )
    )
    doc_seeds = _explode_seeds(
        _hash_words(documents, "doc_id"), dict.fromkeys(masks, F.lit(True))
    )
    hits = BloomFilter(item_seeds, F.col("seed"), seeds.sieve_slots).passed(
        doc_seeds, F.col("seed")
    )
    # Verify each hit once per distinct phrase, then join only the verified matches back to the items that share it.
    pairs = skew_join(
        materialize(_slice_seed_context(hits, "doc", reach)),
        item_seeds.drop("item_id", "item_at").distinct(),
        "seed",
    )
    verified = materialize(_verified(pairs, reach, seeds))
    windows = skew_join(
        verified, item_seeds.select("phrase", "item_id", "item_at"), "phrase"
    )

    doc_pos = F.col("doc_at")
    item_pos = F.col("item_at")
    alignments = windows.groupBy(
        "doc_id", "item_id", (doc_pos - item_pos).alias("diagonal")
    )
    return alignments.agg(
        F.min(doc_pos + F.col("first")).alias("start_word"),
        F.max(doc_pos + F.col("last") + F.col("width")).alias("end_word"),
        F.min(item_pos + F.col("first")).alias("item_start_word"),
        F.min("substitutions").alias("substitutions"),
    ).drop("diagonal")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Drop documents that overlap the benchmark, ignoring short items.

    All columns are preserved. Rows with the same `doc_id` are kept or dropped together.
    """
    overlaps = find_overlaps(documents, benchmark, seeds).where(~_is_short_item(seeds))
    return bloom_anti_join_on_key(documents, F.col("doc_id"), overlaps.select("doc_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status, matching benchmark items and longest overlap in words.

    Matching items too short to count as contamination are listed separately in `brief_items`.
    """
    corpus = Corpus(spark, data_dir)
    is_short = _is_short_item(DEFAULT_SEEDS)
    matches = (
        find_overlaps(corpus.documents, corpus.benchmark)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.when(~is_short, F.col("item_id")))).alias(
                "items"
            ),
            F.sort_array(F.collect_set(F.when(is_short, F.col("item_id")))).alias(
                "brief_items"
            ),
            F.max(F.when(~is_short, F.col("end_word") - F.col("start_word"))).alias(
                "words"
            ),
        )
    )
    return skew_join(
        corpus.documents.select("doc_id"),
        materialize(matches),
        "doc_id",
        "left",
        nulls_match=True,
    ).select(
        "doc_id",
        F.col("words").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("words", F.lit(0)).cast("long").alias("overlap_words"),
        *[
            F.concat_ws(",", F.col(name).cast("array<string>")).alias(name)
            for name in ("items", "brief_items")
        ],
    )


def _is_short_item(seeds: SpacedSeeds) -> Column:
    return F.col("end_word") - F.col("start_word") < min(
        seeds.shortest_item, seeds.window
    )


def _hash_words(rows: DataFrame, id_column: str) -> DataFrame:
    hashes = F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    return rows.select(id_column, hashes.alias("words"))


def _explode_seeds(hashed_texts: DataFrame, masks: Mapping[str, Column]) -> DataFrame:
    """Explode texts into one `seed` row for each word position (`at`) and each mask that fits there.

    `masks` maps each mask to a condition selecting the rows it applies to.
    """
    seed_hashes = [
        F.when(
            condition & (F.col("at") + len(mask) <= F.size("words")),
            F.xxhash64(F.lit(mask_index), *map(_word_at, _compared_offsets(mask))),
        )
        for mask_index, (mask, condition) in enumerate(masks.items())
    ]
    return (
        hashed_texts.withColumn(
            "at",
            F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
        )
        .withColumn("seed", F.explode(F.array(*seed_hashes)))
        .where(F.col("seed").isNotNull())
    )


def _slice_seed_context(seed_rows: DataFrame, side: str, reach: range) -> DataFrame:
    """Replace `words` with the context at the `reach` offsets from each seed. Out-of-bounds positions are null."""
    context = F.array(*map(_word_at, reach))
    return (
        seed_rows.withColumn(f"{side}_context", context)
        .withColumnRenamed("at", f"{side}_at")
        .drop("words")
    )


def _verified(pairs: DataFrame, reach: range, seeds: SpacedSeeds) -> DataFrame:
    """Keep candidate pairs with a window that fits in both texts and is within the substitution limit.

    `first` and `last` are the start offsets of the first and last matching windows, relative to the seed.
    `substitutions` is the lowest mismatch count among the matching windows.
    """
    width = F.col("width")

    def build_bitmask(predicate: Callable[[Column], Column]) -> Column:
        matches = (
            F.col("doc_context")[i] == F.col("item_context")[i]
            for i in range(len(reach))
        )
        return sum(
            F.when(predicate(match), F.lit(1 << i).cast("long")).otherwise(0)
            for i, match in enumerate(matches)
        )

    def count_window_bits(column: str, offset: int) -> Column:
        return F.bit_count(
            F.shiftright(column, offset - reach.start).bitwiseAND(F.col("window_bits"))
        )

    window_bits = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
    with_bitmasks = pairs.withColumns(
        {
            "agreeing": build_bitmask(as_column),
            "present": build_bitmask(F.isnotnull),
            "window_bits": window_bits,
        }
    )
    offsets, substitutions = [], []
    for offset in range(reach.start, 1):
        mismatches = width - count_window_bits("agreeing", offset)
        is_overlap = (count_window_bits("present", offset) == width) & (
            mismatches * seeds.window <= width * seeds.substitutions
        )
        offsets.append(F.when(is_overlap, offset))
        substitutions.append(F.when(is_overlap, mismatches))
    overlap_fields = {
        "first": F.array_min(F.array(*offsets)),
        "last": F.array_max(F.array(*offsets)),
        "substitutions": F.array_min(F.array(*substitutions)),
    }
    # `inline` blocks predicate pushdown into the join, which would duplicate every comparison for each reference.
    windows = with_bitmasks.select(
        "doc_id",
        "doc_at",
        "phrase",
        "width",
        F.inline(F.array(record(**overlap_fields))),
    )
    return windows.where(F.isnotnull("first"))


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("at") + offset)
