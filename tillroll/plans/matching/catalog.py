"""Catalog matching: cluster brand spellings and link products with missing barcodes to catalog entries."""

from __future__ import annotations

import logging
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.cells import null_if_missing, trim_whitespace
from tillroll.functions.identity import normalize_unicode_name, normalize_ascii_name
from tillroll.functions.labels import real_brand
from tillroll.functions.measures import or_zero, ratio
from tillroll.jobs import job
from tillroll.operators.backoff import CONTEXT, join_with_backoff, with_contexts
from tillroll.operators.components import connected_components
from tillroll.operators.near_matches import best_neighbours
from tillroll.operators.skew import skew_join, with_group_totals
from tillroll.plans.matching.descriptions import match_descriptions
from tillroll.plans.star import filter_not_null
from tillroll.scratch import materialize
from tillroll.sources.data_folder import DataFolder, ProductTexts
from tillroll.specs import LINE_NO, PRODUCTS

# Weight of a match on each column. Every subset of columns has a unique sum.
_MATCH_WEIGHTS = {
    "brand": 12,
    "category_3": 13,
    "manufacturer": 9,
    "category_4": 11,
    "category_2": 6,
}


def _is_discriminative(columns: tuple[str, ...]) -> bool:
    """Check that `columns` includes both a category and a brand or manufacturer, since neither suffices alone."""
    return len({name.startswith("category") for name in columns}) == 2


# Column sets to match on, from the strongest evidence to the weakest. `description` concatenates
# all six columns, including missing values.
MATCH_LEVELS = (
    ("brand", "description"),
    *sorted(
        filter(
            _is_discriminative,
            (
                columns
                for size in range(2, 6)
                for columns in combinations(_MATCH_WEIGHTS, size)
            ),
        ),
        key=lambda columns: -sum(_MATCH_WEIGHTS[name] for name in columns),
    ),
    ("category_4", "description"),
)
MIN_CONFIDENCE = 0.6
HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


def brand_clusters(products: DataFrame, min_length: int = 6) -> DataFrame:
    """Map each brand spelling to the most frequent spelling in its cluster.

    Spellings are linked if their normalized forms are equal, or have at least `min_length` characters and
    are one edit apart. Clusters are the connected components of these links.
    """
    brands = (
        filter_not_null(products, "brand")
        .groupBy("brand")
        .agg(F.count("*").alias("product_rows"))
    )
    brands = materialize(brands.withColumn("form", normalize_ascii_name("brand")))
    normalized_names = (
        brands.select("form").where(F.length("form") >= min_length).distinct()
    )
    links = best_neighbours(normalized_names, "form", F.col("form")).select(
        "form", F.col("neighbour.form").alias("other")
    )
    components = connected_components(links).withColumnRenamed("node", "form")

    # A brand with an empty normalized form has no letters or digits, so its raw name cannot collide with another cluster key.
    cluster_key = F.coalesce("component", F.nullif("form", F.lit("")), "brand")
    clustered = with_group_totals(
        skew_join(brands, components, "form", "left").select(
            "brand", "product_rows", cluster_key.alias("cluster")
        ),
        ["cluster"],
        canonical_brand=F.min_by("brand", F.struct(-F.col("product_rows"), "brand")),
        cluster_size=F.count("*"),
    )
    return clustered.drop("cluster")


def match_missing_barcodes(
    incoming: DataFrame,
    catalog: DataFrame,
    texts: ProductTexts | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Match each cleaned product row without a barcode to a catalog entry, where the match is unambiguous.

    Entries are ranked by the set of columns on which they match the row. Case and punctuation are
    ignored, and brand spellings are canonicalized. `matched_on` lists the matching columns of the best
    entries, and `candidate_count` counts their barcodes. Most products share all columns with another,
    so when `texts` is provided, a match on the row's description takes precedence and `matched_on`
    is `product_name`.

    Even a unique candidate can be wrong, since the product may be new, especially if other incoming rows
    match it too. Rows that have a barcode are therefore also matched, for calibration: `confidence` is
    their precision for the same match type, with Laplace smoothing (a prior of 0.5).

    | `status` | Meaning | `barcode` |
    | --- | --- | --- |
    | `linked` | A unique candidate at or above `min_confidence` | The candidate |
    | `doubtful` | A unique candidate below `min_confidence`, for manual review | The candidate |
    | `ambiguous` | Several tied candidates | Null |
    | `unmatched` | No candidate | Null |
    """
    incoming = materialize(incoming.withColumnRenamed("barcode", "own_barcode"))
    catalog = filter_not_null(catalog, "barcode")
    brand_mapping = materialize(
        brand_clusters(catalog.select("brand").union(incoming.select("brand")))
    )

    entries = materialize(_normalize_for_matching(catalog, brand_mapping, "barcode"))
    source_rows = materialize(
        _normalize_for_matching(incoming, brand_mapping, LINE_NO, "own_barcode")
    )
    matches = _match_by_columns(source_rows, entries)
    if texts:
        text_matches = materialize(_match_by_text(source_rows, entries, texts))
        matches = text_matches.unionByName(
            matches.join(text_matches, LINE_NO, "left_anti"), allowMissingColumns=True
        )
    match_type_cols = [
        name
        for name in ("matched_on", "agreements", "conflicts")
        if name in matches.columns
    ]
    matches = with_group_totals(
        matches, ["barcode", "matched_on"], contested=F.count("*") > 1
    )
    is_correct = F.col("barcode") == F.col("own_barcode")
    hit_rate = (F.count_if(is_correct) + 1) / (F.count(is_correct) + 2)
    matches = with_group_totals(
        matches, [*match_type_cols, "contested"], hit_rate=hit_rate
    )
    status = (
        F.when(F.isnull("matched_on"), "unmatched")
        .when(F.isnull("barcode"), "ambiguous")
        .when(F.col("hit_rate") < min_confidence, "doubtful")
        .otherwise("linked")
    )
    confidence = F.when(F.isnotnull("barcode"), F.col("hit_rate")).alias("confidence")
    return matches.where(F.isnull("own_barcode")).select(
        LINE_NO,
        status.alias("status"),
        "barcode",
        "matched_on",
        "candidate_count",
        confidence,
    )


def match_with_holdout(
    incoming: DataFrame, catalog: DataFrame, texts: ProductTexts | None = None
) -> DataFrame:
    """Return `matched_barcode` and `confidence` for rows without a barcode and for `held_out` rows.

    Every fifth line is held out if it has a `known_barcode`: its barcode is masked before any matching or
    calibration. Both columns are null for rows without a confident match.
    """
    is_held_out = F.isnotnull("barcode") & (F.col(LINE_NO) % HOLDOUT_MODULUS == 0)
    incoming = materialize(incoming.withColumn("held_out", is_held_out))
    masked = incoming.withColumn(
        "barcode", F.when(~F.col("held_out"), F.col("barcode"))
    ).drop("held_out")
    links = match_missing_barcodes(masked, catalog, texts).where(
        F.col("status") == "linked"
    )
    rows_to_match = incoming.where(F.col("held_out") | F.isnull("barcode"))
    return rows_to_match.select(
        LINE_NO, "held_out", F.col("barcode").alias("known_barcode")
    ).join(
        links.select(LINE_NO, F.col("barcode").alias("matched_barcode"), "confidence"),
        LINE_NO,
        "left",
    )


def holdout_precision_recall(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return holdout precision and recall as a single row. Recall covers only products present in the catalog."""
    catalog_barcodes = catalog.select(
        F.col("barcode").alias("known_barcode"), F.lit(True).alias("listed")
    ).distinct()
    true_positives = F.count_if(F.col("matched_barcode") == F.col("known_barcode"))
    return skew_join(
        matches.where("held_out"), catalog_barcodes, "known_barcode", "left"
    ).agg(
        F.count("*").alias("rows"),
        ratio(true_positives, F.count("matched_barcode")).alias("precision"),
        ratio(true_positives, F.count("listed")).alias("recall"),
    )


def _match_by_columns(source_rows: DataFrame, entries: DataFrame) -> DataFrame:
    unique_barcode = F.when(F.min("barcode") == F.max("barcode"), F.min("barcode"))
    lookup = with_contexts(entries, MATCH_LEVELS).groupBy(*CONTEXT)
    lookup = lookup.agg(
        unique_barcode.alias("barcode"), F.count_distinct("barcode").alias("candidates")
    )
    matched_on = F.get(
        F.lit([",".join(level) for level in MATCH_LEVELS]), "level"
    ).alias("matched_on")
    return join_with_backoff(source_rows, LINE_NO, lookup, MATCH_LEVELS).select(
        LINE_NO,
        "own_barcode",
        "barcode",
        matched_on,
        or_zero("candidates").alias("candidate_count"),
    )


def _match_by_text(
    source_rows: DataFrame, entries: DataFrame, texts: ProductTexts
) -> DataFrame:
    descriptions = texts.descriptions.select(
        LINE_NO, null_if_missing(trim_whitespace("description")).alias("text")
    )
    names = texts.names.withColumnRenamed("product_name", "text").distinct()
    named_entries = skew_join(
        names,
        entries.select("barcode", "brand", "category_3").distinct(),
        "barcode",
        bulky=True,
    )
    matches = match_descriptions(
        source_rows.join(descriptions.hint("merge"), LINE_NO), named_entries
    )
    matches = matches.join(source_rows.select(LINE_NO, "own_barcode"), LINE_NO)
    return matches.withColumns(
        {"matched_on": F.lit("product_name"), "candidate_count": F.lit(1)}
    )


def _normalize_for_matching(
    products: DataFrame, brand_mapping: DataFrame, *keys: str
) -> DataFrame:
    columns = [name for name in PRODUCTS.columns if name != "barcode"]
    with_canonical_brand = skew_join(
        products, brand_mapping.select("brand", "canonical_brand"), "brand", "left"
    )
    normalized = with_canonical_brand.withColumn(
        "brand", real_brand("canonical_brand")
    ).select(
        *keys,
        *[
            F.nullif(normalize_unicode_name(name), F.lit("")).alias(name)
            for name in columns
        ],
    )
    return normalized.withColumn(
        "description", F.array_join(F.array(*columns), "|", "")
    )


@job
def brand_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand's spellings to a canonical name, so that its sales are not split between them."""
    return brand_clusters(DataFolder(spark, data_dir).products)


@job
def match_products_without_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link incoming products without a barcode to the catalog, and evaluate the matching on a holdout set."""
    data = DataFolder(spark, data_dir)
    matches = materialize(
        match_with_holdout(data.cleaned(PRODUCTS), data.products, data.product_texts)
    )
    log.info(
        "Held-out products: %s",
        holdout_precision_recall(matches, data.products).first().asDict(),
    )
    return matches
