"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence gets a logistic score, and the document score is their noisy-OR, `1 - Π(1 - p)`. Only
documents are labelled. Fitting the noisy-OR attributes each label to the few sentences that explain it,
so the model can locate offending sentences without sentence-level labels.

A sentence's features are its words and their stems. Weights are non-negative, so benign text cannot offset
toxic text. Nor does benign text accumulate into a toxic score. The *leak*, the probability that a document
is toxic for reasons the model does not capture, is applied once per document rather than once per sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus
from tillroll.llm.ragged import RaggedArray, build_struct_lists
from tillroll.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from tillroll.llm.words import Spellings, Words
from tillroll.scratch import materialize, scratch_scope

TOXICITY_THRESHOLD = 0.5
# Sentences scoring below this do not contribute to the document score, however many there are.
NEGLIGIBLE_THRESHOLD = 0.1

_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_END = r"""[.!?…。！？]["'”’)]*$"""
# The baseline log-odds of a sentence, and the lower bound on the leak's log-odds.
_SENTENCE_BIAS, _LEAST_LEAK = -7.0, -12.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        max_documents: Maximum number of labelled documents to sample by hash, half per label.
        max_chars: Character budget for the sample. Whole documents are added while they fit.
            Documents longer than a tenth of the budget are excluded.
        max_features: Maximum number of features to select, ranked by association with toxic documents.
        chance_evidence: The log-likelihood ratio that some benign features reach by chance. The L1 penalty
            is 1 per unit of weight at this ratio and falls steeply for features with stronger evidence.
        dropout: Fraction of a toxic document's sentences masked at each step, so that each offending
            word learns enough weight to flag the document on its own.
    """

    max_documents: int = 10_000
    max_chars: int = 30_000_000
    max_features: int = 2048
    chance_evidence: float = 8.0
    dropout: float = 0.3
    steps: int = 300


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class _Sentences:
    """Splits texts into sentences at line breaks and after words that end in terminal punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(texts)
        is_sentence_end = pc.match_substring_regex(
            words.vocabulary, _SENTENCE_END
        ).to_numpy(zero_copy_only=False)
        self.word_bounds = np.union1d(
            words.line_bounds, np.flatnonzero(is_sentence_end[words.codes]) + 1
        )
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.word_features = Spellings(words.vocabulary).stems(_STEM_LENGTHS)

    def with_features(self, features: np.ndarray) -> RaggedArray:
        """Return the distinct indices of the `features` present in each sentence."""
        indices = (
            pc.index_in(self.word_features.values, pa.array(features))
            .fill_null(-1)
            .to_numpy()
        )
        matches = (
            RaggedArray(indices, self.word_features.bounds)
            .where(indices >= 0)
            .take(self.words.codes)
        )
        return RaggedArray(matches.values, matches.bounds[self.word_bounds]).distinct()


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier: `weights` of hashed `features` add to a sentence's log-odds; `bias` is the leak log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    ) -> ToxicityModel:
        """Train on the `text` of documents that `labels` marks as `toxic` (1) or clean (0).

        Null labels and labels with no matching document are ignored. Conflicting labels for an id resolve to 1.
        If either class has no examples, the model classifies nothing as toxic.
        """
        with scratch_scope():
            sample, class_weights = _draw_sample(documents, labels, config)
            class_counts = dict(sample.groupBy("toxic").count().collect())
            if len(class_counts) < 2:
                return cls(np.zeros(0, np.int64), np.zeros(0), _LEAST_LEAK)
            features, evidence = _select_features(
                sample,
                class_counts[1] / sum(class_counts.values()),
                config.max_features,
            )
            bags = _build_feature_bags(sample, features).toArrow().sort_by("turn")
        weights, bias = _fit_noisy_or(bags, evidence, class_weights, config)
        return cls(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a toxicity `score` from 0 to 1 for its `text`, and its offending `sentences`.

    A sentence is flagged if it scores at least 0.5. If the document reaches that threshold but no single
    sentence does, its top-scoring sentences are flagged. Each has `start` and `end` offsets in code points
    and a `score`. Null, empty or benign text scores the leak probability, regardless of length. Duplicate
    rows and rows with a null id are all scored. Other columns are ignored, and empty input returns no rows.
    Each text is processed whole, using about 50 times its size in memory.
    """

    def score_texts(texts: pa.Array) -> Columns:
        sentences = _Sentences(texts)
        matches = sentences.with_features(model.features)
        hazards = _hazards(
            RaggedArray(model.weights[matches.values], matches.bounds).sums()
        )
        sentence_probs = -np.expm1(-hazards)
        hazards_by_text = RaggedArray(
            hazards * (sentence_probs >= NEGLIGIBLE_THRESHOLD), sentences.bounds
        )
        scores = -np.expm1(-hazards_by_text.sums() - np.logaddexp(0, model.bias))
        row_indices = hazards_by_text.owners
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, row_indices, sentence_probs)
        flagged = np.flatnonzero(
            (scores[row_indices] >= TOXICITY_THRESHOLD)
            & (sentence_probs >= np.minimum(max_probs[row_indices], TOXICITY_THRESHOLD))
        )
        starts, ends = sentences.words.code_points(
            sentences.word_bounds[flagged], sentences.word_bounds[flagged + 1]
        )
        return scores, build_struct_lists(
            row_indices[flagged],
            len(texts),
            start=starts,
            end=ends,
            score=sentence_probs[flagged],
        )

    added_schema = "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
    return map_texts(documents.select("doc_id", "text"), score_texts, added_schema)


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 20% held-out test split."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels, then score every document and locate its offending sentences."""
    corpus = Corpus(spark, data_dir)
    model = ToxicityModel.fit(corpus.documents, corpus.labels.where(~is_held_out()))
    spans = F.transform(
        "sentences",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    return score_toxicity(corpus.documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_sentences"),
    )


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert per-sentence weight sums to `-log(1 - p)`, which makes noisy-OR additive. Zero weight maps to 0."""
    return np.logaddexp(0, _SENTENCE_BIAS + weight_sums) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def _draw_sample(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return a bounded, stratified sample of `toxic`, `turn` and `text`, and class weights that offset downsampling."""
    spark = documents.sparkSession
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    max_per_class = config.max_documents // 2
    clean, toxic = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    candidates = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    candidates = candidates.join(F.broadcast(clean.union(toxic)), "doc_id").withColumn(
        "turn", F.xxhash64("text", "toxic")
    )
    # Deduplicate, since repeated texts would make all of their words look predictive.
    candidates = materialize(candidates.select("toxic", "turn", "text").distinct())
    candidates = candidates.where(F.length("text") <= config.max_chars // 10)

    lengths = (
        candidates.select("turn", F.length("text"))
        .orderBy("turn")
        .limit(config.max_documents)
        .toArrow()
    )
    keys_in_budget = lengths[0].to_numpy()[
        np.cumsum(lengths[1].to_numpy(), dtype=np.int64) <= config.max_chars
    ]
    sample = candidates.where(
        F.col("turn") <= F.lit(int(keys_in_budget[-1]) if len(keys_in_budget) else None)
    )
    class_weights = np.maximum(
        [
            class_counts.get(0, 0) / max_per_class,
            class_counts.get(1, 0) / max_per_class,
        ],
        1,
    )
    return sample, class_weights / class_weights.min()


def _select_features(
    sample: DataFrame, toxic_fraction: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features over twice as frequent in toxic as in clean documents, with log-likelihood ratios."""

    def count_document_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            sentences = _Sentences(batch["text"])
            features = np.unique(sentences.word_features.values)
            matches = sentences.with_features(features)
            features_by_text = RaggedArray(
                matches.values, matches.bounds[sentences.bounds]
            ).distinct()
            is_toxic = batch["toxic"].to_numpy()[features_by_text.owners] == 1
            toxic_counts, clean_counts = (
                np.bincount(features_by_text.values[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield features, toxic_counts, clean_counts

    counts = map_batches(
        sample, count_document_frequencies, "feature bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    evidence = sum(
        observed
        * F.log(F.greatest(observed, F.lit(1)) / ((toxic_count + clean_count) * prior))
        for observed, prior in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    candidates = counts.where(
        (toxic_count > 1)
        & (
            toxic_count / toxic_fraction
            > 2 * (clean_count + 0.5) / (1 - toxic_fraction)
        )
    )
    top_features = (
        candidates.withColumn("evidence", evidence)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _build_feature_bags(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each document as `hits`, an array of (sentence index, feature index) pairs."""

    def extract_hits(texts: pa.Array) -> Columns:
        sentences = _Sentences(texts)
        matches = sentences.with_features(features)
        row_indices = np.searchsorted(sentences.bounds, matches.owners, "right") - 1
        return [
            build_struct_lists(
                row_indices,
                len(texts),
                sentence=matches.owners - sentences.bounds[row_indices],
                feature=matches.values,
            )
        ]

    return map_texts(
        sample, extract_hits, "hits array<struct<sentence: int, feature: int>>"
    )


def _fit_noisy_or(
    bags: pa.Table,
    evidence: np.ndarray,
    class_weights: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak by penalised maximum likelihood, using projected gradient descent with Adam updates."""
    hits = bags["hits"].combine_chunks()
    hit_sentence, hit_feature = (field.to_numpy() for field in hits.flatten().flatten())
    sentence_keys, hit_sentence = np.unique(
        pc.list_parent_indices(hits).to_numpy() << 32 | hit_sentence,
        return_inverse=True,
    )
    bag_indices = sentence_keys >> 32
    labels = bags["toxic"].to_numpy()
    n_features = len(evidence)
    l1_penalties = (config.chance_evidence / evidence) ** 4
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        keep_mask = (
            rng.random(len(sentence_keys)) >= config.dropout * labels[bag_indices]
        )
        weight_sums = keep_mask * np.bincount(
            hit_sentence, weights[hit_feature], len(sentence_keys)
        )
        bag_hazards = np.bincount(
            bag_indices, _hazards(weight_sums), len(bags)
        ) + np.logaddexp(0, bias)
        bag_grad = class_weights[labels] * np.where(
            labels, -1 / np.expm1(bag_hazards.clip(1e-12, 50)), 1
        )
        sentence_grad = bag_grad[bag_indices] / (
            1 + np.exp(-_SENTENCE_BIAS - weight_sums)
        )
        weight_grad = (
            np.bincount(
                hit_feature, (keep_mask * sentence_grad)[hit_sentence], n_features
            )
            + l1_penalties
        )
        return np.append(weight_grad, bag_grad.sum() / (1 + np.exp(-bias)))

    lower_bounds = np.append(np.zeros(n_features), _LEAST_LEAK)
    parameters = lower_bounds / 2
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for learning_rate in np.linspace(0.3, 0, config.steps, endpoint=False):
        gradient = compute_gradient(parameters[:-1], parameters[-1])
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters = np.maximum(
            parameters - learning_rate * first_moment / np.sqrt(second_moment + 1e-12),
            lower_bounds,
        )
    return parameters[:-1], float(parameters[-1])
