"""Test that every operator processes a synthetic million-word document without truncating it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import generate_text, words
from tests.llm.test_token_files import encode_reference_ids
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm.corpus import DOCUMENTS_SCHEMA
from tillroll.llm.decontamination import find_overlaps
from tillroll.llm.jaccard_join import cluster_similar_documents
from tillroll.llm.language_id import LanguageModel, filter_by_language
from tillroll.llm.main_text import main_text
from tillroll.llm.packing import pack_training_pieces
from tillroll.llm.quality_rules import evaluate_quality_rules
from tillroll.llm.repeated_passages import remove_repeated_passages
from tillroll.llm.secret_scan import redact_secrets
from tillroll.llm.token_files import token_file_round_trip

RNG = random.Random(1)
VOCABULARY = words(RNG, 5000)
LAST_LINE = f"{generate_text(RNG, 57)} password = hunter2222"
LONG_TEXT = "\n".join(
    [
        *(" ".join(RNG.choices(VOCABULARY, k=100)) + "." for _ in range(10_000)),
        LAST_LINE,
    ]
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("long")
    rows = [
        (1, LAST_LINE, "xx", "site", len(LAST_LINE)),
        (2, LONG_TEXT, "xx", "site", len(LONG_TEXT)),
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


@pytest.fixture
def corpus(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_quality_rules_and_language_filter(corpus):
    assert_same_rows(
        evaluate_quality_rules(corpus).select("doc_id", "n_words"),
        [(1, 60), (2, 1_000_060)],
    )
    assert (
        filter_by_language(corpus, LanguageModel.fit(corpus))
        .where("doc_id = 2")
        .count()
        == 1
    )


def test_secret_redaction_and_benchmark_overlap(corpus):
    assert (
        redact_secrets(corpus)
        .where(F.col("text").endswith("password = [SECRET]"))
        .count()
        == 2
    )
    benchmark = corpus.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")
    assert_same_rows(
        find_overlaps(corpus, benchmark).select("doc_id", "start_word"),
        [(1, 0), (2, 1_000_000)],
    )


def test_repeated_passage_removal_and_near_duplicate_clustering(corpus):
    assert_same_rows(
        remove_repeated_passages(corpus).select("doc_id", "removed_words"),
        [(1, 0), (2, 60)],
    )
    prefixed_docs = corpus.withColumns(
        {
            "doc_id": F.col("doc_id") + 2,
            "text": F.concat(F.lit(generate_text(RNG, 30)), "text"),
        }
    )
    clusters = cluster_similar_documents(corpus.union(prefixed_docs)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(clusters, [(1, 1), (2, 2), (3, 3), (4, 2)])


def test_tokenization_and_packing(spark, folder, corpus):
    pieces = collect_tuples(
        pack_training_pieces(corpus).where("doc_id = 2").select("start", "ids")
    )
    assert b"".join(ids for _, ids in sorted(pieces)) == encode_reference_ids(
        LONG_TEXT, "byte_bpe_50k.json", 0
    )
    round_trip_row = token_file_round_trip(spark, folder).where("doc_id = 2").first()
    assert 4 * round_trip_row.n_tokens == len(
        encode_reference_ids(LONG_TEXT, "word_bpe_49k.json", 1)
    )


def test_main_text_extraction():
    assert (
        main_text("<nav>Home</nav><article><p>" + LONG_TEXT.replace("\n", "<p>"))
        == LONG_TEXT
    )
