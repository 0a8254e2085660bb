"""Tests for the toxicity model trained on document-level labels. The insults are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import documents, make_edge_case_rows, words
from tests.support import assert_same_rows, read_table, records, collect_tuples
from tillroll.llm.corpus import Corpus
from tillroll.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    document_toxicity,
    is_held_out,
    score_toxicity,
)
from tillroll.llm.words import Spellings

INSULTS = ("blorfhead", "snarglewit", "grubnoggin")
VOCABULARY = words(random.Random(1), 300)


def generate_text_with_insults(
    rng: random.Random, n_insults: int
) -> tuple[str, list[str]]:
    """Return a random text and the toxic sentences it contains."""
    sentences = [rng.choices(VOCABULARY, k=6) for _ in range(rng.randrange(4, 25))]
    toxic_sentences = [
        sentences[index]
        for index in sorted(rng.sample(range(len(sentences)), n_insults))
    ]
    for sentence in toxic_sentences:
        sentence[rng.randrange(6)] = rng.choice([str, str.upper])(rng.choice(INSULTS))
    text = "".join(
        " ".join(sentence) + "." + rng.choice(" \n") for sentence in sentences
    )
    return text, [" ".join(sentence) + "." for sentence in toxic_sentences]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            generate_text_with_insults(rng, rng.randint(2, 3) * (n % 5 == 0))[0],
            int(n % 5 == 0),
        )
        for n in range(400)
    ]
    rows += [
        (doc_id, text, rng.choice([0, 0, 1, None]))
        for doc_id, text in make_edge_case_rows(1000)
    ]
    rows = documents(spark, rows, "doc_id long, text string, toxic int")
    return rows.withColumn("toxic", F.lit("not a label")), rows.select(
        "doc_id", "toxic"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return ToxicityModel.fit(*labelled)


def test_locates_toxic_sentences_in_unseen_documents(spark, model):
    rng = random.Random(3)
    samples = [generate_text_with_insults(rng, n % 3) for n in range(90)]
    actual = records(
        score_toxicity(
            documents(spark, enumerate(text for text, _ in samples)), model
        ).orderBy("doc_id")
    )
    for (text, toxic_sentences), row in zip(samples, actual, strict=True):
        assert [
            text[sentence["start"] : sentence["end"]] for sentence in row["sentences"]
        ] == toxic_sentences
        assert (row["score"] >= 0.5) == bool(toxic_sentences)


def test_document_score_is_leaky_noisy_or_of_sentence_scores(spark):
    weights = {"ugh": 7.5, "bah": 5.5, "meh": 2.0}
    features = Spellings(pa.array(list(weights))).stems([4]).values
    model = ToxicityModel(features, np.array(list(weights.values())), -3.0)
    rng = random.Random(4)
    texts = [
        [rng.choices([*weights, *VOCABULARY[:9]], k=3) for _ in range(rng.randrange(6))]
        for _ in range(80)
    ]

    def compute_reference_score(sentences: list[list[str]]) -> float:
        p_doc_clean = 1 / (1 + math.exp(-3))
        for sentence in sentences:
            p_sentence_clean = (1 + math.exp(-7)) / (
                1 + math.exp(sum(weights.get(word, 0) for word in set(sentence)) - 7)
            )
            p_doc_clean *= p_sentence_clean if p_sentence_clean <= 0.9 else 1
        return 1 - p_doc_clean

    rows = enumerate(
        " ".join(" ".join(sentence) + "!" for sentence in text) for text in texts
    )
    scored_df = score_toxicity(documents(spark, rows), model)
    assert_same_rows(
        scored_df.drop("sentences"), enumerate(map(compute_reference_score, texts))
    )


def test_document_length_does_not_inflate_score(spark, model):
    rng = random.Random(5)
    insult = "You utter blorfhead!"
    filler = " ".join(
        " ".join(rng.choices(VOCABULARY, k=10)) + "." for _ in range(50_000)
    )
    rows = enumerate(
        [
            "Fine day.",
            "Fine day. " * 100_000,
            f"{filler} {filler}",
            f"{filler} {insult} {filler}",
        ]
    )
    short, repeated, long, toxic = (
        score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert short.score == repeated.score < 0.5 and long.score < 0.5 <= toxic.score
    assert [(span.start, span.end) for span in toxic.sentences] == [
        (len(filler) + 1, len(filler) + 1 + len(insult))
    ]


def test_recall_and_precision_on_held_out_documents(spark, large):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large, "labels")}
    predictions = collect_tuples(
        document_toxicity(spark, large).where("held_out").select("doc_id", "predicted")
    )
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    )
    true_positives = confusion[1, 1]
    assert (
        true_positives / (true_positives + confusion[1, 0]) >= 0.88
        and true_positives / (true_positives + confusion[0, 1]) >= 0.95
    )


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    actual = records(score_toxicity(documents(spark, make_edge_case_rows(0)), model))
    assert len(actual) == len(make_edge_case_rows(0)) and all(
        0 <= row["score"] < 0.5 and not row["sentences"] for row in actual
    )


@pytest.mark.parametrize("condition", ["toxic = 0", "toxic = 1", "false"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(labelled, condition):
    docs_df, labels_df = labelled
    assert (
        score_toxicity(docs_df, ToxicityModel.fit(docs_df, labels_df.where(condition)))
        .where("score >= 0.5")
        .isEmpty()
    )


def test_fit_on_capped_sample_is_independent_of_partitioning(labelled, model):
    config = TrainingConfig(max_documents=120, max_chars=50_000)
    first, second = (
        ToxicityModel.fit(*(df.repartition(n) for df in labelled), config)
        for n in (1, 5)
    )
    assert (
        np.array_equal(first.weights, second.weights)
        and first.weights.any()
        and first.bias != model.bias
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium, tmp_path
):
    corpus = Corpus(spark, medium)
    predictions = collect_tuples(document_toxicity(spark, medium))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    labels = {row["doc_id"]: row["toxic"] for row in read_table(medium, "labels")}
    assert (
        np.mean(
            [
                row[3] == labels[row[0]]
                for row in predictions
                if row[1] and row[0] in labels
            ]
        )
        >= 0.92
    )

    corpus.documents.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    corpus.labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(document_toxicity(spark, str(tmp_path)), predictions)


def test_empty_table_returns_no_scores(spark, labelled):
    empty_df = documents(spark, [])
    assert score_toxicity(empty_df, ToxicityModel.fit(empty_df, labelled[1])).isEmpty()
