"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables at `location`, each stored as `<name>.parquet`."""

    spark: SparkSession
    location: str

    @property
    def documents(self) -> DataFrame:
        """Plain-text documents: `doc_id`, `text`, `lang` (the declared language), `source` and `n_chars`."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data: `item_id` and `text`."""
        return self._read("benchmark")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: `doc_id`, `quality` (0 or 1) and `toxic` (0 or 1)."""
        return self._read("labels")

    @property
    def conversations(self) -> DataFrame:
        """Conversations, one row per turn: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: `vec_id` and `embedding`."""
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")
