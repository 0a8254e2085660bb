"""Test language identification on held-out texts, and each evidence source in isolation on synthetic texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, records, collect_tuples
from tillroll.llm.corpus import DOCUMENTS_SCHEMA, PAGES_SCHEMA, Corpus
from tillroll.llm.language_id import (
    DEFAULT_FUSION,
    FusionConfig,
    LanguageModel,
    corpus_languages,
    document_evidence,
    identify_languages,
    filter_by_language,
    page_evidence,
)

# Two synthetic languages that share one word.
GERMAN = "rok zug taxi wik"
FRENCH = "bel mon taxi ces"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(
            spark,
            [(1, GERMAN, "de", None, 0), (2, FRENCH, "fr", None, 0)],
            DOCUMENTS_SCHEMA,
        )
    )


def judge(
    spark, model, rows: list[tuple], fusion_config: FusionConfig = DEFAULT_FUSION
) -> list[dict]:
    keyed_rows = [(key, *row) for key, row in enumerate(rows)]
    evidence = spark.createDataFrame(
        keyed_rows, "key int, text string, declared string, address string"
    )
    return records(identify_languages(evidence, model, fusion_config).orderBy("key"))


def test_each_evidence_source_resolves_ambiguous_text(spark, model):
    context_rows = [(GERMAN, None, "http://de.shop.com/")] * 30 + [
        (FRENCH, None, "https://fr.shop.com/")
    ] * 30
    context_rows += [(FRENCH, None, "a.blog.co.uk")] * 30 + [
        (GERMAN, None, "a.news.co.uk")
    ] * 30
    expected = {
        (EITHER, "fr", None): "fr",
        (EITHER, "de", None): "de",
        (EITHER, None, "http://new.fr/de/"): "fr",
        (EITHER, None, "http://new.at"): "de",
        (EITHER, None, "HTTP://user@FR.shop.com.:8080/x"): "fr",
        (EITHER, None, "de.shop.com"): "de",
        (EITHER, None, "//new.blog.co.uk?x"): "fr",
        (EITHER, None, "new.news.co.uk"): "de",
        (GERMAN * 3, "fr", "http://fr.shop.com/"): "de",
    }
    result = judge(spark, model, [*expected, (EITHER, "xx", None), *context_rows])
    assert [(row["language"], row["kept"]) for row in result[:9]] == [
        (language, True) for language in expected.values()
    ]
    assert not result[9]["kept"] and 0.45 < result[9]["confidence"] < 0.55


def test_posterior_matches_manual_calculation(spark, model):
    rows = [
        (EITHER, "de", "a.x.org"),
        (FRENCH, None, "a.x.org"),
        (FRENCH, None, "a.x.org"),
    ]
    rows += [(GERMAN, None, "b.x.org"), (FRENCH, None, "y.org")]
    p_german, p_french = 3 / 8, 4 / 8
    for german_votes, french_votes in ((1, 3), (1, 2), (0, 2)):
        total = german_votes + french_votes + 10
        p_german = (german_votes + 10 * p_german) / total
        p_french = (french_votes + 10 * p_french) / total
    p_german = p_german * (0.9 + 0.1 / 3)
    p_french = p_french * 0.1 / 3
    assert judge(spark, model, rows)[0]["confidence"] == pytest.approx(
        p_german / (p_german + p_french), rel=1e-4
    )


def test_fusion_matches_reference_implementation_on_random_evidence(spark, model):
    rng = random.Random(1)
    languages = ["de", "fr", "und"]
    hosts = [
        f"{host}.{domain}.{suffix}"
        for host in "ab"
        for domain in "xy"
        for suffix in ("org", "fr", "de")
    ]
    texts = [EITHER, "taxi ro", "bel", "zug mon mon", "qqq"]
    rows = [
        (rng.choice(texts), rng.choice(["de", "fr", "xx", None]), rng.choice(hosts))
        for _ in range(120)
    ]
    likelihoods = np.exp(model.log_likelihoods(pa.array([row[0] for row in rows])))

    def apply_hint(language: str, probs: np.ndarray, weight: float) -> np.ndarray:
        return (
            (1 - weight) * probs + weight * np.equal(languages, language)
            if language in languages[:2]
            else probs
        )

    votes, expected = likelihoods.argmax(axis=1), []
    for i, (_, declared, host) in enumerate(rows):
        labels = host.split(".")
        prior = apply_hint(
            labels[-1], (np.bincount(votes, minlength=3) + 1) / (len(rows) + 3), 0.7
        )
        for level in (2, 1, 0):
            domain_votes = [
                votes[j]
                for j, row in enumerate(rows)
                if j != i and row[2].split(".")[level:] == labels[level:]
            ]
            prior = (np.bincount(domain_votes, minlength=3) + 10 * prior) / (
                len(domain_votes) + 10
            )
        posterior = (
            likelihoods[i] * prior * apply_hint(declared, np.full(3, 1 / 3), 0.9)
        )
        expected.append(
            (
                languages[posterior.argmax()],
                pytest.approx(posterior.max() / posterior.sum()),
            )
        )
    assert [
        (row["language"], row["confidence"]) for row in judge(spark, model, rows)
    ] == expected


def test_fit_learns_all_languages_or_raises_above_limit(spark):
    texts = [
        "".join(chr(0x4E00 + 8 * i + offset) for offset in range(8)) * 3
        for i in range(130)
    ]
    docs = documents(
        spark,
        [(i, text, f"l{i}", None, 0) for i, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    assert filter_by_language(docs, LanguageModel.fit(docs)).count() == 130
    with pytest.raises(ValueError, match="over 129 languages"):
        LanguageModel.fit(docs, max_languages=129)


def test_unknown_and_unwanted_languages_are_rejected(spark, model):
    rows = [
        (text, "de", "x.de")
        for text in ("совсем другой язык здесь", "12 + 3", None, FRENCH, GERMAN)
    ]
    result = judge(spark, model, rows, FusionConfig(wanted=("de",)))
    assert [(row["language"], row["kept"]) for row in result] == [
        *[("und", False)] * 3,
        ("fr", False),
        ("de", True),
    ]


def test_accuracy_on_held_out_documents(spark, medium):
    docs = Corpus(spark, medium).documents
    is_held_out = F.col("doc_id") % 2 == 1
    model = LanguageModel.fit(docs.where(~is_held_out), rows_per_language=60)
    result = identify_languages(
        document_evidence(docs.where(is_held_out), F.col("lang")), model
    )
    assert (
        result.agg(
            F.avg(((F.col("key") == F.col("language")) & F.col("kept")).cast("int"))
        ).first()[0]
        >= 0.99
    )


def test_every_document_and_page_is_classified_once(spark, small):
    corpus = Corpus(spark, small)
    result = corpus_languages(spark, small)
    declared = page_evidence(corpus.pages, F.col("page_id")).select("key", "declared")
    assert_same_rows(
        result.where("doc_id IS NOT NULL").select("doc_id"),
        corpus.documents.select("doc_id"),
    )
    assert_same_rows(
        result.where("page_id IS NOT NULL").select("page_id", "language"), declared
    )


def test_declared_language_is_read_from_html_root_element(spark):
    pages = [
        "<HTML dir=ltr LANG='DE-at'>",
        '<html xml:lang="fr">',
        '<html><p lang="es">',
        None,
    ]
    result = page_evidence(
        documents(
            spark, [(i, None, html) for i, html in enumerate(pages)], PAGES_SCHEMA
        ),
        F.col("page_id"),
    )
    assert collect_tuples(result.orderBy("key").select("declared")) == [
        ("de",),
        ("fr",),
        ("",),
        (None,),
    ]


def test_filter_preserves_valid_rows_with_duplicate_or_null_ids(spark, model):
    valid_rows = [
        (1, GERMAN, None, "s", None),
        (1, GERMAN, None, "s", None),
        (None, FRENCH, "de", None, 1),
    ]
    invalid_rows = [
        (random.Random(i).choice([1, None, 5]), text, "de", "s", 0)
        for i, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    result = filter_by_language(
        documents(spark, valid_rows + invalid_rows, DOCUMENTS_SCHEMA), model
    )
    assert_same_rows(result, documents(spark, valid_rows, DOCUMENTS_SCHEMA))


def test_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(
        spark,
        [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENTS_SCHEMA,
    )
    result = filter_by_language(docs, LanguageModel.fit(docs)).select("text")
    assert_same_rows(
        result,
        [(text,) for text in EDGE_CASE_TEXTS if any(map(str.isalpha, text or ""))],
    )
