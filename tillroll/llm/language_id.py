"""Identify languages by Bayesian fusion of evidence from the text, its markup and its URL.

    posterior(language) ∝ P(text | language) · P(declared language | language) · prior(language | host)

The text likelihood comes from letter trigrams. The prior is estimated from the other texts in the corpus:
each votes for its most likely language, and votes are aggregated by host, domain and top-level domain (TLD).
Each level is smoothed towards its parent, so a frequent host relies on its own votes, a new host backs off
to its domain, and a new domain to its TLD. The likelihood dominates for long texts, while short texts
depend more on the declared language and the prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from tillroll.llm.words import Spellings, Words
from tillroll.operators.sieve import bloom_anti_join_on_key
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize

UNDETERMINED = "und"
TRAINING_ROWS_PER_LANGUAGE = 5000
MAX_LANGUAGES = 512

# Country-code TLDs associated with a single language.
TLD_LANGUAGES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_NUM_BUCKETS = 1 << 16
# Probability mass that each language spreads uniformly over all trigrams, to allow for names and foreign words.
_BACKGROUND_SHARE = 0.05
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*[^/?#:\s.])"
)
# The last two labels of a host, or three under a public suffix such as `co.uk`.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)
_HTML_LANG_PATTERN = r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b"""


@dataclass(frozen=True)
class LanguageModel:
    """Letter-trigram distributions per language. The last is uniform and represents all unknown languages."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE,
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageModel:
        """Train on the full `text` of about `rows_per_language` rows per `lang`, sampled by a hash of `doc_id`.

        Unlabelled rows are ignored. Every label is modelled, at 256 KiB each. More than `max_languages` labels
        raise a `ValueError`, since omitting a language would cause all its documents to be rejected.
        """
        labelled = labelled.where(F.col("lang") != UNDETERMINED)
        row_counts = dict(
            labelled.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(row_counts) > max_languages:
            raise ValueError(
                f"There are over {max_languages} languages. Mend the labels, or raise max_languages."
            )
        languages = sorted(row_counts)
        counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
        if languages:
            language_index = (
                F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
            )
            row_count = F.get(
                F.lit([row_counts[language] for language in languages]), language_index
            )
            sample = labelled.where(
                F.pmod(F.xxhash64("doc_id"), row_count) < rows_per_language
            )
            totals = _count_trigrams(
                sample.select(language_index.alias("language"), "text")
            ).toArrow()
            counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        counts[counts.sum(axis=1) == 0] = 1
        probs = (1 - _BACKGROUND_SHARE) * counts / counts.sum(
            axis=1, keepdims=True
        ) + _BACKGROUND_SHARE / _NUM_BUCKETS
        return cls((*languages, UNDETERMINED), np.log(probs).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language log-likelihood matrix, divided by 3 because each letter is in three trigrams."""
        words = Words(texts)
        trigrams = _hash_trigrams(words.vocabulary)
        per_word = (
            RaggedArray(table[trigrams.values], trigrams.bounds).sums()
            for table in self.log_probabilities
        )
        return (
            np.stack(
                [
                    RaggedArray(scores[words.codes], words.bounds).sums()
                    for scores in per_word
                ],
                axis=1,
            )
            / 3
        )


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and acceptance criteria for language identification.

    Attributes:
        declared_trust: The probability that a declared language is reliable rather than uniformly random.
        suffix_trust: The prior mass assigned to a country-code TLD's language before votes are counted.
        smoothing: The weight of the parent level, as a pseudocount, when smoothing TLD, domain or host votes.
        min_confidence: The minimum posterior probability to accept.
        wanted: The languages to accept. Defaults to all languages the model was trained on.
    """

    declared_trust: float = 0.9
    suffix_trust: float = 0.7
    smoothing: float = 10.0
    min_confidence: float = 0.65
    wanted: tuple[str, ...] | None = None


DEFAULT_FUSION = FusionConfig()


def document_evidence(documents: DataFrame, key: Column) -> DataFrame:
    """Build evidence for plain documents, with `source` as the host and no declared language. `lang` is ignored."""
    declared = F.lit(None).cast("string").alias("declared")
    return documents.select(
        key.alias("key"), declared, F.col("source").alias("address"), "text"
    )


def page_evidence(pages: DataFrame, key: Column) -> DataFrame:
    """Extract each page's declared language (`<html lang>`), URL and main text."""
    declared = F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)).alias(
        "declared"
    )
    pages = pages.select(
        key.alias("key"), declared, F.col("url").alias("address"), "html"
    )
    return extract_main_text(pages, keep=("key", "declared", "address"))


def identify_languages(
    evidence: DataFrame, model: LanguageModel, config: FusionConfig = DEFAULT_FUSION
) -> DataFrame:
    """Predict each row's language from its full `text`, `declared` language and `address` (a URL or a host).

    Returns each row's `key`, its most likely `language`, that language's posterior `confidence`, the
    `text_language` predicted from the text alone, and whether the row is `kept`.

    Null texts and texts without letters are `und` with confidence 0 and are never kept. Texts that match
    no trained language are also rejected, unless the model has no trained languages to compare against.
    Null or unknown declared languages and null addresses are ignored. Ties are broken by language name.
    Duplicate rows each vote and are each returned. Other columns are ignored, and empty input returns
    no rows. Each text is processed in full and needs about 50 times its size in memory.
    """
    languages = model.languages
    indices = range(len(model.languages))
    scored = materialize(_score(evidence, model))
    vote_counts = [F.count_if(F.col("vote") == index) for index in indices]
    votes = scored.groupBy("host").agg(F.array(*vote_counts).alias("host_votes"))
    hosts, corpus_votes = _aggregate_votes(materialize(votes), len(languages))

    prior = F.lit(
        [
            (count + 1) / (sum(corpus_votes) + len(corpus_votes))
            for count in corpus_votes
        ]
    )
    prior = _boost_language(
        F.col("suffix_language"), languages, prior, config.suffix_trust
    )
    for level in ("suffix", "domain", "host"):
        prior = _smooth_votes(F.col(f"{level}_votes"), prior, config.smoothing)
    uniform = F.array_repeat(F.lit(1 / len(languages)), len(languages))
    declared_probs = _boost_language(
        F.col("declared"), languages, uniform, config.declared_trust
    )
    weights = F.zip_with(
        F.zip_with("likelihoods", prior, lambda a, b: a * b),
        declared_probs,
        lambda a, b: a * b,
    )

    fused = skew_join(scored, hosts, "host", "left", nulls_match=True).withColumn(
        "weights", weights
    )
    max_weight = F.array_max("weights")
    has_letters = F.col("vote").isNotNull()

    def get_language(index: Column) -> Column:
        return F.when(
            has_letters, F.get(F.lit(list(languages)), index.cast("int"))
        ).otherwise(UNDETERMINED)

    predictions = fused.select(
        "key",
        get_language(F.array_position("weights", max_weight) - 1).alias("language"),
        F.when(has_letters, max_weight / _array_sum(F.col("weights")))
        .otherwise(0.0)
        .alias("confidence"),
        get_language(F.col("vote")).alias("text_language"),
    )
    allowed_languages = (
        (languages[:-1] or languages) if config.wanted is None else config.wanted
    )
    confidence = F.col("confidence")
    is_confident = (confidence >= config.min_confidence) & (confidence > 0)
    return predictions.withColumn(
        "kept", F.col("language").isin(*allowed_languages) & is_confident
    )


def filter_by_language(
    documents: DataFrame, model: LanguageModel, config: FusionConfig = DEFAULT_FUSION
) -> DataFrame:
    """Keep full rows confidently identified as an allowed language, avoiding unnecessary shuffles of text."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), "source")
    predictions = materialize(
        identify_languages(document_evidence(documents, key), model, config).select(
            "key", "kept"
        )
    )
    return bloom_anti_join_on_key(
        documents, key, predictions.where(~F.col("kept")).select("key")
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a `doc_id` or a `page_id`."""
    corpus = Corpus(spark, data_dir)
    documents = document_evidence(
        corpus.documents, F.struct("doc_id", F.lit(None).cast("long").alias("page_id"))
    )
    pages = page_evidence(
        corpus.pages, F.struct(F.lit(None).cast("long").alias("doc_id"), "page_id")
    )
    predictions = identify_languages(
        documents.union(pages), LanguageModel.fit(corpus.documents)
    )
    return predictions.select("key.*", *predictions.columns[1:])


def _hash_trigrams(vocabulary: pa.Array) -> RaggedArray:
    hashes = Spellings(vocabulary).ngrams(3)
    return RaggedArray(hashes.values & (_NUM_BUCKETS - 1), hashes.bounds)


def _count_trigrams(sample: DataFrame) -> DataFrame:
    """Count trigrams per `cell`, a flat index into the language-by-bucket matrix."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"])
            trigrams = _hash_trigrams(words.vocabulary).take(words.codes)
            language_indices = np.repeat(
                batch["language"].to_numpy(), np.diff(trigrams.bounds[words.bounds])
            )
            counts = np.bincount(language_indices * _NUM_BUCKETS + trigrams.values)
            yield np.flatnonzero(counts), counts[counts > 0]

    return (
        map_batches(sample, count_partition, "cell int, count bigint")
        .groupBy("cell")
        .sum("count")
    )


def _score(evidence: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each text with its `likelihoods`, scaled to a maximum of 1, and their argmax (`vote`)."""
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Columns:
        scores = broadcast_model.value.log_likelihoods(texts)
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        likelihood_lists = RaggedArray(
            likelihoods.reshape(-1), np.arange(len(scores) + 1) * scores.shape[1]
        ).to_lists()
        return likelihood_lists, pa.array(
            scores.argmax(axis=1), mask=scores[:, -1] == 0
        )

    host = F.nullif(
        F.regexp_extract(F.lower("address"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")
    return map_texts(
        evidence.select("key", "declared", host, "text"),
        score_texts,
        "likelihoods array<double>, vote int",
    )


def _aggregate_votes(votes: DataFrame, n_languages: int) -> tuple[DataFrame, list[int]]:
    """Return the hosts joined with their domain and TLD vote totals, and the corpus-wide totals."""
    host = F.col("host")
    vote_sums = F.array(
        *[
            F.coalesce(F.sum(F.col("host_votes")[index]), F.lit(0))
            for index in range(n_languages)
        ]
    )
    hosts = votes.where(host.isNotNull()).withColumns(
        {
            "domain": F.regexp_extract(host, _DOMAIN_PATTERN, 1),
            "suffix": F.regexp_extract(host, r"\.([^.\d]++)$", 1),
        }
    )
    enriched = hosts
    for level in ("domain", "suffix"):
        totals = (
            hosts.where(F.col(level) != "")
            .groupBy(level)
            .agg(vote_sums.alias(f"{level}_votes"))
        )
        enriched = skew_join(enriched, totals, level, "left", probe=hosts)
    tld_cases = [
        F.when(F.col("suffix").isin(*tlds), language)
        for language, tlds in TLD_LANGUAGES.items()
    ]
    return (
        materialize(enriched.withColumn("suffix_language", F.coalesce(*tld_cases))),
        votes.agg(vote_sums).first()[0],
    )


def _boost_language(
    target: Column, languages: Sequence[str], probs: Column, weight: float
) -> Column:
    """Shift a `weight` fraction of the probability mass to the `target` language, if the model knows it."""
    boost = F.when(target.isin(*languages[:-1]), weight).otherwise(0.0)
    return F.zip_with(
        probs,
        F.lit(list(languages)),
        lambda prob, language: (1 - boost) * prob
        + F.when(language == target, boost).otherwise(0.0),
    )


def _smooth_votes(votes: Column, prior: Column, smoothing: float) -> Column:
    """Return the posterior mean of a Dirichlet centred on `prior`, given all `votes` except the row's own."""

    def smooth(prob: Column, index: Column) -> Column:
        other_votes = F.get(votes, index) - (F.col("vote") == index).cast("int")
        return F.coalesce(
            F.try_divide(
                other_votes + smoothing * prob, _array_sum(votes) - 1 + smoothing
            ),
            prob,
        )

    return F.transform(prior, smooth)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
