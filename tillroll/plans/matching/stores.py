"""Resolve scanned store names to canonical retailers.

Names are first normalized by uppercasing and removing punctuation and branch numbers. A normalized name
(`form`) is treated as a variant of a clearly more frequent one if it is one edit away, or consists of that
name followed by scanning noise. Links only point to more frequent names and each name has at most one
outgoing link, so two established retailers with similar names are never merged, even through a variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cells import regexp_extract_or_null, trim_whitespace
from tillroll.functions.identity import text_digest
from tillroll.jobs import job
from tillroll.operators.components import connected_components
from tillroll.operators.near_matches import best_neighbours
from tillroll.operators.skew import skew_join, with_group_totals
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder
from tillroll.specs import TRANSACTIONS

# One-edit matches are unreliable for shorter names.
MIN_MISSPELT_LENGTH = 5
# A shorter suffix may indicate a different business with a similar name.
MIN_NOISE_WORDS = 3
# A variant has at most this share of its retailer's receipts, or at most MAX_RARE_RECEIPTS receipts.
MAX_VARIANT_SHARE = 0.25
MAX_RARE_RECEIPTS = 2

_BRANCH = r"(?i)(?:#|\bNo\.) ?(\d++)"
_POSSESSIVE = r"(?i)['’]S\b"


def resolve_retailers(lines: DataFrame) -> DataFrame:
    """Return one row per `store_name` with its `retailer`, `branch` and resolution method (`resolved_by`)."""
    spelling = trim_whitespace(F.regexp_replace("store_name", _BRANCH, ""))
    names = materialize(
        filter_not_null(lines, "store_name")
        .groupBy("store_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("receipt_id").alias("receipts"),
        )
        .withColumn("spelling", F.coalesce(F.nullif(spelling, F.lit("")), "store_name"))
        .withColumn("words", _words(F.col("spelling")))
        .withColumn(
            "form",
            F.coalesce(F.nullif(F.array_join("words", ""), F.lit("")), "spelling"),
        )
    )
    frequency_order = F.struct(-F.col("receipts"), "spelling")
    normalized_names = materialize(
        names.groupBy("form").agg(
            F.sum("receipts").alias("receipts"),
            F.min_by("words", frequency_order).alias("words"),
        )
    )
    links = materialize(
        _link_misspellings(normalized_names)
        .unionByName(_link_suffix_variants(normalized_names))
        .groupBy("form")
        .agg(
            F.min_by(
                F.struct("meant", "reason"),
                F.struct("reason", -F.col("strength"), "meant"),
            ).alias("link")
        )
        .select("form", "link.*")
    )
    components = connected_components(links.select("form", "meant")).toDF(
        "form", "family"
    )

    resolved = skew_join(
        skew_join(names.drop("words"), links, "form", "left"),
        components,
        "form",
        "left",
        probe=names,
    )
    resolved = with_group_totals(
        resolved.withColumn("family", F.coalesce("family", "form")),
        ["family"],
        retailer=F.min_by("spelling", F.struct(F.isnotnull("meant"), frequency_order)),
        retailer_receipts=F.sum("receipts"),
    )
    unlinked_reason = F.when(
        F.col("store_name") == F.col("retailer"), "as_written"
    ).otherwise("formatting")
    return resolved.select(
        "store_name",
        "retailer",
        regexp_extract_or_null("store_name", _BRANCH)
        .try_cast("bigint")
        .alias("branch"),
        F.coalesce("reason", unlinked_reason).alias("resolved_by"),
        "line_count",
        "receipts",
        "retailer_receipts",
    )


def _words(name: Column) -> Column:
    cleaned_name = F.regexp_replace(
        F.regexp_replace(name, _POSSESSIVE, ""), r"(?U)[^\p{L}\p{N}\s]+", ""
    )
    return F.regexp_extract_all(F.upper(cleaned_name), F.lit(r"(?U)\S+"), 0)


def _is_variant_of(other_receipts: Column) -> Column:
    receipts = F.col("receipts")
    is_infrequent = (receipts <= other_receipts * MAX_VARIANT_SHARE) | (
        receipts <= MAX_RARE_RECEIPTS
    )
    return is_infrequent & (receipts < other_receipts)


def _link_misspellings(normalized_names: DataFrame) -> DataFrame:
    """Link normalized names to more frequent ones that are one edit away, using receipt count as link strength."""
    eligible_names = normalized_names.select("form", "receipts").where(
        F.length("form") >= MIN_MISSPELT_LENGTH
    )
    return (
        best_neighbours(eligible_names, "form", F.struct(-F.col("receipts"), "form"))
        .where(_is_variant_of(F.col("neighbour.receipts")))
        .select("form", "neighbour.form", "neighbour.receipts", F.lit("misspelling"))
        .toDF("form", "meant", "strength", "reason")
    )


def _link_suffix_variants(normalized_names: DataFrame) -> DataFrame:
    """Link each normalized name to the longest more frequent name that matches a prefix of its words.

    All eligible prefixes are tried. They are shuffled as digests to keep space linear in a name's word count.
    """
    word_count = F.size("words")
    prefix = F.array_join(F.slice("words", 1, F.col("strength")), "")
    keyed = normalized_names.withColumn("key", text_digest("form"))
    prefixes = (
        keyed.where(word_count > MIN_NOISE_WORDS)
        .withColumn(
            "strength", F.explode(F.sequence(F.lit(1), word_count - MIN_NOISE_WORDS))
        )
        .select("key", "receipts", "strength", text_digest(prefix).alias("opening"))
    )
    longest_matches = (
        skew_join(
            prefixes,
            keyed.select("key", "form", "receipts").toDF(
                "opening", "meant", "meant_receipts"
            ),
            "opening",
        )
        .where(_is_variant_of(F.col("meant_receipts")))
        .groupBy("key")
        .agg(
            F.max_by("meant", "strength").alias("meant"),
            F.max("strength").alias("strength"),
        )
    )
    return keyed.join(longest_matches, "key").select(
        "form", "meant", "strength", F.lit("trailing_noise").alias("reason")
    )


@job
def resolve_store_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every existing or incoming store name to its retailer, so that sales can be reported by retailer."""
    data = DataFolder(spark, data_dir)
    columns = ["store_name", "receipt_id"]
    return resolve_retailers(
        data.transactions.select(columns).unionByName(
            data.cleaned(TRANSACTIONS).select(columns)
        )
    )
