"""Match free-text supplier descriptions to catalog products.

Abbreviated and misspelt words in a description are first mapped to the catalog vocabulary. Blocking keys
are then generated from names and descriptions: one word or two nearby words, with or without the brand
and the size. A key that is unique to one product makes that product a candidate. Keys are aggregated
before the join, so a common key never causes fan-out. Each candidate is then scored on all words and attributes.

Spark estimates the size of the word and key tables from their compressed files, but they are many times
larger in memory. The joins here therefore do not let Spark choose which side to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import regexp_extract_or_null
from tillroll.functions.identity import text_digest
from tillroll.functions.measures import or_zero, record
from tillroll.operators.near_matches import one_edit_matches
from tillroll.operators.skew import skew_join
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.specs import LINE_NO

_SIZE = r"(?<![\d.])(\d{1,9}(?:\.\d{1,3})?) ?(KG|G|ML|L|CT)\b"
_PACK = r"\b(?:PACK OF |X|(?=\d{1,3}[ -]?(?:PK|PACK)\b))(\d{1,3})"
_MIN_ABBREVIATION_LENGTH = 2
_MIN_MISSPELT_LENGTH = 5
# Scalar attributes compared between the two sides, in addition to their words.
_MATCH_ATTRIBUTES = ("size", "pack", "brand", "category_3")


def match_descriptions(source_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `barcode`, `agreements` and `conflicts` for each `line_no` with a unique top-scoring catalog entry.

    `source_rows` has `line_no` and `entries` has `barcode`; both also have `text`, `brand` and `category_3`.
    `agreements` counts shared words and attributes; `conflicts` counts those where the row contradicts the entry.
    """
    entries = materialize(_parse_descriptions(entries, "barcode"))
    source_rows = materialize(_parse_descriptions(source_rows, LINE_NO))
    source_rows = materialize(_map_to_catalog_vocabulary(source_rows, entries))
    key_index = _blocking_keys(entries, "barcode").groupBy("clue")
    key_index = key_index.agg(
        F.min("barcode").alias("barcode"), F.max("barcode").alias("last")
    )
    unique_keys = materialize(
        key_index.where(F.col("barcode") == F.col("last")).drop("last")
    )
    candidates = skew_join(
        _blocking_keys(source_rows, LINE_NO), unique_keys, "clue", bulky=True
    )
    candidates = materialize(candidates.select(LINE_NO, "barcode").distinct())

    entry_features = entries.select(
        "barcode", F.struct("words", *_MATCH_ATTRIBUTES).alias("entry")
    ).distinct()
    pairs = skew_join(candidates, entry_features, "barcode", bulky=True).join(
        source_rows.hint("merge"), LINE_NO
    )
    match_flags = [
        (F.col(attribute) == F.col("entry")[attribute]).cast("int")
        for attribute in _MATCH_ATTRIBUTES
    ]
    agreements = F.size(F.array_intersect("words", "entry.words")) + sum(
        map(or_zero, match_flags)
    )
    conflicts = F.size(F.array_except("words", "entry.words")) + sum(
        or_zero(1 - flag) for flag in match_flags
    )
    score = agreements - conflicts
    best = pairs.groupBy(LINE_NO).agg(
        F.max(
            record(
                score=score,
                barcode=F.col("barcode"),
                agreements=agreements,
                conflicts=conflicts,
            )
        ).alias("best"),
        F.min_by("barcode", F.struct(-score, "barcode")).alias("first"),
    )
    return (
        best.where(F.col("best.barcode") == F.col("first"))
        .select(LINE_NO, "best.*")
        .drop("score")
    )


def _parse_descriptions(products: DataFrame, id_col: str) -> DataFrame:
    """Parse each text into `words`, `size` (in grams, millilitres or pieces) and `pack` count."""
    text = F.upper("text")
    amount = regexp_extract_or_null(text, _SIZE).cast("decimal(15,3)")
    unit = regexp_extract_or_null(text, _SIZE, 2)
    cleaned_text = F.regexp_replace(
        text, r"\d+ ?(?:KG|G|ML|L|CT|PK)\b|\bPACK(?: OF)?\b|[^\p{L}\s]", ""
    )
    return filter_not_null(products, "text").select(
        id_col,
        "brand",
        "category_3",
        F.regexp_extract_all(cleaned_text, F.lit(r"\p{L}{2,}"), 0).alias("words"),
        (amount * F.when(unit.isin("KG", "L"), 1000).otherwise(1))
        .cast("bigint")
        .alias("size"),
        F.coalesce(
            regexp_extract_or_null(text, _PACK).cast("int"),
            F.when(amount.isNotNull(), 1),
        ).alias("pack"),
    )


def _map_to_catalog_vocabulary(source_rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace each out-of-vocabulary word with its most frequent catalog match. Drop words with no match."""
    word = F.col("word")
    vocabulary = (
        entries.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    tokens = source_rows.select(
        LINE_NO, F.posexplode("words").alias("position", "written")
    )

    # Any prefix may be an abbreviation. Prefixes are shuffled as digests to keep space linear in word length.
    indexed_vocab = materialize(
        vocabulary.withColumn("word_no", F.monotonically_increasing_id())
    )
    prefixes = indexed_vocab.withColumn(
        "cut", F.explode(F.sequence(F.lit(_MIN_ABBREVIATION_LENGTH), F.length(word)))
    )
    without_vowels = indexed_vocab.select(
        "word_no", text_digest(F.regexp_replace(word, r"(?<=.)[AEIOU]", ""))
    )
    abbreviations = prefixes.select(
        "word_no", text_digest(F.left(word, "cut")).alias("form")
    ).union(without_vowels)
    distinct_tokens = materialize(
        tokens.select("written").distinct().withColumn("form", text_digest("written"))
    )
    abbrev_matches = skew_join(abbreviations, distinct_tokens, "form", bulky=True).join(
        indexed_vocab, "word_no"
    )
    abbrev_matches = materialize(abbrev_matches.drop("form", "word_no"))
    long_tokens = distinct_tokens.select("written").where(
        F.length("written") >= _MIN_MISSPELT_LENGTH
    )
    unmatched = materialize(
        long_tokens.join(abbrev_matches, "written", "left")
        .where(word.isNull())
        .select("written")
    )
    fuzzy_matches = one_edit_matches(unmatched, indexed_vocab.select("word")).join(
        indexed_vocab.drop("word_no"), "word"
    )
    best_word = F.max_by(word, F.struct(word == F.col("written"), "count", word)).alias(
        "word"
    )
    token_mapping = materialize(
        abbrev_matches.unionByName(fuzzy_matches).groupBy("written").agg(best_word)
    )

    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
        "word"
    ].alias("words")
    normalized = (
        skew_join(tokens, token_mapping, "written", bulky=True)
        .groupBy(LINE_NO)
        .agg(ordered_words)
    )
    return normalized.join(source_rows.drop("words").hint("merge"), LINE_NO)


def _blocking_keys(products: DataFrame, id_col: str) -> DataFrame:
    """Hash each word, alone and paired with each of the next two, with and without the brand and the size."""
    word, other = F.col("word"), F.col("other")
    brand_options = ([], ["brand"])
    size_options = ([], ["size"], ["size", "pack"])
    hashes = [
        F.xxhash64(F.least(word, other), F.greatest(word, other), *a, *b)
        for a in brand_options
        for b in size_options
    ]
    return (
        products.select("*", F.posexplode("words").alias("position", "word"))
        .withColumn("other", F.explode(F.slice("words", F.col("position") + 1, 3)))
        .select(id_col, F.explode(F.array(*hashes)).alias("clue"))
    )
