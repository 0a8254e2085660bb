"""Tests for fuzzy matching, which has no exact reference result, using corrupted store names and products."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dataframe,
    query,
    read_table,
    recording_plans,
    records,
    settings,
    collect_tuples,
)
from tillroll.plans.matching.catalog import (
    holdout_precision_recall,
    match_missing_barcodes,
    match_products_without_barcode,
    match_with_holdout,
)
from tillroll.plans.matching.descriptions import match_descriptions
from tillroll.plans.matching.stores import resolve_store_names, resolve_retailers
from tillroll.plans.reports.repaired import repair_transactions, retailer_sales
from tillroll.sources.data_folder import DataFolder, ProductTexts
from tillroll.specs import PRODUCTS, TRANSACTIONS, USERS
from tillroll.statements import load_statement


def resolve(spark, receipt_counts: dict[str, int]) -> dict[str, tuple]:
    rows = [
        (name, f"{name} {n}")
        for name, count in receipt_counts.items()
        for n in range(count)
    ]
    resolved_df = resolve_retailers(
        make_dataframe(
            spark, "store_name string, receipt_id string", [*rows, (None, "r")]
        )
    )
    return {row[0]: row[1:4] for row in collect_tuples(resolved_df)}


def test_resolves_store_name_variants(spark):
    noisy_name = 'Corner Café thank you \\ "come\nagain" 店 ' + "noise " * 500
    variants = [
        "corner café",
        "CORNER CAFÉ #12",
        "CORNER CAFÉ'S",
        "COR-NER CAFÉ®",
        "CORNNER CAFÉ No. 7",
        noisy_name,
    ]
    assert resolve(
        spark,
        {
            "CORNER CAFÉ": 40,
            **dict.fromkeys(variants, 2),
            "CORNER CAFÉ BAR": 2,
            "#5": 1,
            "": 1,
        },
    ) == {
        "CORNER CAFÉ": ("CORNER CAFÉ", None, "as_written"),
        "corner café": ("CORNER CAFÉ", None, "formatting"),
        "CORNER CAFÉ #12": ("CORNER CAFÉ", 12, "formatting"),
        "CORNER CAFÉ'S": ("CORNER CAFÉ", None, "formatting"),
        "COR-NER CAFÉ®": ("CORNER CAFÉ", None, "formatting"),
        "CORNNER CAFÉ No. 7": ("CORNER CAFÉ", 7, "misspelling"),
        noisy_name: ("CORNER CAFÉ", None, "trailing_noise"),
        "CORNER CAFÉ BAR": ("CORNER CAFÉ BAR", None, "as_written"),
        "#5": ("#5", 5, "as_written"),
        "": ("", None, "as_written"),
    }


@pytest.mark.parametrize("unrelated", [{}, {"FOOD LION": 2}])
def test_resolves_split_name_with_trailing_noise(spark, unrelated):
    noisy_name = "WAL MART thank you come again"
    assert resolve(spark, {"WALMART": 40, noisy_name: 1, **unrelated})[noisy_name] == (
        "WALMART",
        None,
        "trailing_noise",
    )


def test_frequent_retailers_with_similar_names_are_not_merged(spark):
    actual = resolve(
        spark, {"FOODWAY": 50, "GOODWAY": 40, "OODWAY": 1, "ABC": 50, "ABD": 1}
    )
    assert {
        name: retailer for name, (retailer, *_) in actual.items() if name != retailer
    } == {"OODWAY": "FOODWAY"}


def test_resolves_randomly_corrupted_store_names(spark):
    rng = random.Random(6)
    receipt_counts = Counter()
    ground_truth = {}
    for _ in range(150):
        retailer = "".join(rng.choices(string.ascii_uppercase, k=8)) + rng.choice(
            ["", " MARKET", " & SONS"]
        )
        receipt_counts[retailer] += rng.randrange(5, 60)
        for pos in rng.sample(range(8), 4):
            misspelled = (
                retailer[:pos]
                + rng.choice(["", "É", retailer[pos] * 2, "-" + retailer[pos]])
                + retailer[pos + 1 :]
            )
            name = rng.choice([str.lower, str.title, str])(misspelled) + rng.choice(
                ["", "®", f" #{pos}"]
            )
            receipt_counts[name] += 1
            ground_truth[name] = retailer
    actual = resolve(spark, receipt_counts)
    assert (
        mean(actual[name][0] == retailer for name, retailer in ground_truth.items())
        >= 0.99
    )


def test_all_store_names_resolve_to_fewer_canonical_retailers(spark, medium):
    actual = records(resolve_store_names(spark, medium))
    name_counts_sql = f"""
        SELECT store_name, count(*) FROM (
            SELECT store_name FROM stored_transactions
            UNION ALL SELECT store_name FROM ({load_statement("clean_transactions")}))
        WHERE store_name IS NOT NULL GROUP BY store_name"""
    assert_same_rows(
        [(row["store_name"], row["line_count"]) for row in actual],
        query(medium, name_counts_sql),
    )
    retailers = {row["retailer"] for row in actual}
    assert len(retailers) < len(actual) / 2
    assert all(len(retailer) < 50 and "#" not in retailer for retailer in retailers)


def test_retailer_sales_aggregates_by_resolved_name(spark, awkward):
    retailers = {
        row[0]: row[1]
        for row in collect_tuples(
            resolve_retailers(DataFolder(spark, awkward).transactions)
        )
    }
    lines_by_retailer = defaultdict(list)
    for line in read_table(awkward, "stored_transactions"):
        if (line["final_quantity"] or 0) > 0:
            lines_by_retailer[retailers.get(line["store_name"])].append(line)

    expected = []
    for retailer, lines in lines_by_retailer.items():
        name_count, receipt_count, buyer_count = (
            len({line[column] for line in lines} - {None})
            for column in ("store_name", "receipt_id", "user_id")
        )
        sales = float(sum(line["final_sale"] or 0 for line in lines))
        expected.append(
            (retailer, name_count, len(lines), receipt_count, buyer_count, sales)
        )
    assert_same_rows(retailer_sales(spark, awkward), expected)


def test_drops_only_unambiguous_rescans(spark):
    def make_receipt(receipt_id: str, user_id: str, *barcodes: int) -> list[dict]:
        return [
            {
                "receipt_id": receipt_id,
                "user_id": user_id,
                "store_name": "MART",
                "barcode": barcode,
            }
            for barcode in barcodes
        ]

    lines = [
        *make_receipt("1", "ann", 7),
        *make_receipt("2", "bob", 7),
        *make_receipt("3", "cyd", 7),
        *make_receipt("4", "ann", 7),
    ]
    lines += [*make_receipt("5", "ann", 1, 2, 3), *make_receipt("6", "bob", 1, 2, 3)]
    actual = repair_transactions(
        make_dataframe(spark, TRANSACTIONS.schema, lines),
        make_dataframe(spark, USERS.schema, []),
    )
    assert_same_rows(actual.select("receipt_id"), zip("123555"))


def test_matches_products_on_all_shared_attributes(spark):
    salsa = {
        "category_2": "Dips",
        "category_3": "Salsa",
        "manufacturer": "ACME",
        "brand": "ZESTIFY",
    }
    catalog = [
        salsa | {"barcode": 1, "category_4": "Hot"},
        *[salsa | {"barcode": n} for n in (2, 3, 3, None)],
    ]
    catalog += [salsa | {"barcode": 4, "manufacturer": "OTHER", "category_4": "Mild"}]
    delivery_rows = [
        salsa | {"category_4": "HOT", "brand": "Zestfy®"},
        salsa,
        salsa | {"manufacturer": "OTHER"},
        salsa | {"brand": "BRAND NOT KNOWN"},
        {"category_2": "Dips", "category_3": "Salsa"},
        # This row has a known barcode, which raises the confidence of the first row's match pattern.
        catalog[0],
    ]
    delivery_df = make_dataframe(
        spark,
        f"line_no bigint, {PRODUCTS.schema}",
        [row | {"line_no": n} for n, row in enumerate(delivery_rows)],
    )
    assert_same_rows(
        match_missing_barcodes(
            delivery_df, make_dataframe(spark, PRODUCTS.schema, catalog)
        ),
        [
            (0, "linked", 1, "brand,description", 1, 2 / 3),
            (1, "ambiguous", None, "brand,description", 2, None),
            (2, "doubtful", 4, "brand,category_3,manufacturer,category_2", 1, 0.5),
            (3, "ambiguous", None, "category_3,manufacturer,category_2", 3, None),
            (4, "unmatched", None, None, 0, None),
        ],
    )


def test_description_disambiguates_product_variants(spark):
    names = [
        "Brelkonu Golden Lime Salsa 450 g",
        "Brelkonu Golden Lime Salsa 450 g, 2 Pack",
    ]
    names += ["Brelkonu Golden Mango Salsa 450 g", "Brelkonu Golden Mango Salsa 1000 g"]
    descriptions = [
        "BRELK. GLDN LIME 450G (promo)",
        "salsa 0.45 kg x2 brelkonu lime",
        "Brlkn Mangoo 450g",
        "MANGO 1 KG",
    ]
    descriptions += ["Brelkonu Golden Salsa", " N/A"]
    texts = ProductTexts(
        make_dataframe(spark, "barcode bigint, product_name string", enumerate(names)),
        make_dataframe(
            spark, "line_no bigint, description string", enumerate(descriptions)
        ),
    )
    salsa = {"category_3": "Salsa", "brand": "ZESTY"}
    delivery_df = make_dataframe(
        spark,
        f"line_no bigint, {PRODUCTS.schema}",
        [salsa | {"line_no": n} for n in range(6)],
    )
    matches = match_missing_barcodes(
        delivery_df,
        make_dataframe(
            spark, PRODUCTS.schema, [salsa | {"barcode": n} for n in range(4)]
        ),
        texts,
    )
    assert_same_rows(
        matches.select("line_no", "barcode"), enumerate([0, 1, 2, 3, None, None])
    )


@pytest.mark.parametrize(
    ("with_texts", "linked"), [(False, (500, 0.8)), (True, (5000, 0.95))]
)
def test_match_confidence_is_calibrated_on_masked_barcodes(
    spark, large, with_texts, linked
):
    data = DataFolder(spark, large)
    delivery_df = data.cleaned(PRODUCTS).where("barcode IS NOT NULL")
    ground_truth = dict(collect_tuples(delivery_df.select("line_no", "barcode")))
    masked_df = delivery_df.withColumn(
        "barcode", F.when(F.col("barcode") % 2 == 0, F.col("barcode"))
    )
    matches = records(
        match_missing_barcodes(
            masked_df, data.products, data.product_texts if with_texts else None
        )
    )

    assert mean(row["status"] != "unmatched" for row in matches) >= 0.7
    for status, min_count, min_precision in (("linked", *linked), ("doubtful", 1, 0)):
        links = [row for row in matches if row["status"] == status]
        precision = mean(
            row["barcode"] == ground_truth[row["line_no"]] for row in links
        )
        assert len(links) >= min_count and precision >= min_precision
        assert abs(precision - mean(row["confidence"] for row in links)) <= 0.05


def test_matches_long_words_truncated_at_different_lengths(spark):
    names = ["Schokoladenkuchenmischung 450 g", "Schokoladenkeksriegel 450 g"]
    truncated_names = [names[0][:14], names[1][:13], names[0][:20], names[1][:18]]
    texts = ProductTexts(
        make_dataframe(spark, "barcode bigint, product_name string", enumerate(names)),
        make_dataframe(
            spark, "line_no bigint, description string", enumerate(truncated_names)
        ),
    )
    delivery_df = make_dataframe(
        spark, f"line_no bigint, {PRODUCTS.schema}", [{"line_no": n} for n in range(4)]
    )
    matches = match_missing_barcodes(
        delivery_df,
        make_dataframe(spark, PRODUCTS.schema, [{"barcode": 0}, {"barcode": 1}]),
        texts,
    )
    assert_same_rows(matches.select("line_no", "barcode"), enumerate([0, 1, 0, 1]))


def test_returns_one_row_per_product_with_missing_or_holdout_barcode(spark, awkward):
    source_sql = (
        f"({load_statement('clean_products')}) WHERE barcode IS NULL OR line_no % 5 = 0"
    )
    expected = query(
        awkward, f"SELECT line_no, barcode IS NOT NULL, barcode FROM {source_sql}"
    )
    matches = collect_tuples(match_products_without_barcode(spark, awkward))
    assert_same_rows([row[:3] for row in matches], expected)
    assert all(
        (match is None) == (confidence is None) for *_, match, confidence in matches
    )


def test_recovers_holdout_barcodes_without_label_leakage(spark, large):
    data = DataFolder(spark, large)
    matches = match_products_without_barcode(spark, large)
    metrics = holdout_precision_recall(matches, data.products).first()
    assert metrics.rows > 1000 and metrics.precision >= 0.95 and metrics.recall >= 0.8

    scrambled_barcode = F.when(
        F.col("line_no") % 5 == 0, F.col("barcode") % 1000
    ).otherwise(F.col("barcode"))
    delivery_df = data.cleaned(PRODUCTS).withColumn("barcode", scrambled_barcode)
    scrambled_matches = match_with_holdout(
        delivery_df, data.products, data.product_texts
    )
    assert_same_rows(
        scrambled_matches.drop("known_barcode"), matches.drop("known_barcode")
    )


def test_token_and_feature_tables_are_not_broadcast_despite_small_files(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices(string.ascii_uppercase, k=7)) for _ in range(300)]
    products = [
        (n, " ".join(rng.sample(words, 6)), "brand", "category") for n in range(2000)
    ]
    df = make_dataframe(
        spark, "line_no bigint, text string, brand string, category_3 string", products
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}
    ), recording_plans() as plans:
        matches = match_descriptions(df, df.withColumnRenamed("line_no", "barcode"))
    assert not re.search(
        r"BroadcastHashJoin \[(clue|line_no|(form|written).*BuildLeft)", "".join(plans)
    )
    assert_same_rows(
        matches.select("line_no", "barcode"), [(n, n) for n in range(2000)]
    )
