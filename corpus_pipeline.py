"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except
the last preserves its input columns, including any extra ones. All stages accept empty input, in which case
the pipeline returns an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import Corpus
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.language_id import LanguageModel, filter_by_language
from tillroll.llm.packing import pack_training_pieces
from tillroll.llm.secret_scan import redact_secrets
from tillroll.llm.tokens import WORD_CACHE_SIZE
from tillroll.scratch import materialize_with_cleanup


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the languages labeled in the corpus.

    Texts with no letters, including null and empty ones, are dropped. `lang` and `source` may be null.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact duplicates, near-duplicates and repeated rows.

    Null and blank texts count as duplicates of each other, so only one of them is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`, and all rows sharing their IDs. Null texts never match."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences, one row per piece. Null texts are treated as empty."""
    # Use a smaller cache: earlier stages have grown the executor heaps, leaving less memory for the Python workers.
    return pack_training_pieces(docs, remembered_words=WORD_CACHE_SIZE // 2)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
