"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Vectors are quantized to integers and deduplicated, so a vector that makes up a third of the table costs no more
than any other. The covariance is a sum of weighted matrix products over blocks of distinct vectors, which are
centred first to avoid catastrophic cancellation when the mean is large. Each distinct vector is whitened once
and joined back to its rows. Only the sums, one value per pair of dimensions, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.identity import text_digest
from tillroll.llm.corpus import Corpus
from tillroll.llm.ragged import RaggedArray
from tillroll.llm.tasks import Batches, Columns, map_batches
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize

QUANTIZATION_SCALE = 256
# The covariance matrix takes 128 MB at this dimensionality.
MAX_DIMENSIONS = 4096
_ENTRIES_PER_BLOCK = 1 << 20
_EXACT_DECIMAL_TYPE = "decimal(38,0)"
# Converts a task's batches into (matrix, row weights) pairs.
_WeightedBlocks = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Centroid:
    """The exact mean of a set of vectors, stored as per-dimension weighted `sums` and the total weight `n`."""

    n: int
    sums: tuple[int, ...]

    @classmethod
    def of(cls, vectors: DataFrame) -> Centroid:
        """Compute the centroid from the `x` and `weight` columns."""
        total_weight, width = vectors.agg(F.sum("weight"), F.max(F.size("x"))).first()
        if (width or 0) > MAX_DIMENSIONS:
            raise ValueError(
                f"A vector has {width} dimensions, and at most {MAX_DIMENSIONS} can be whitened"
            )
        entries = vectors.select(
            "weight", F.posexplode("x").alias("dimension", "entry")
        )
        sums = entries.groupBy("dimension").agg(
            F.sum(F.col("entry").cast(_EXACT_DECIMAL_TYPE) * F.col("weight"))
        )
        return cls(
            total_weight or 0, tuple(int(total) for _, total in sorted(sums.collect()))
        )

    def blocks(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield size-limited row blocks with their centred vectors. The mean's integer part is subtracted first."""
        width = len(self.sums)
        integer_part = np.array([total // self.n for total in self.sums], np.float64)
        fractional_part = np.array([total % self.n / self.n for total in self.sums])
        block_size = _ENTRIES_PER_BLOCK // max(width, 1)
        for block in (
            batch.slice(i, block_size)
            for batch in batches
            for i in range(0, len(batch), block_size)
        ):
            matrix = np.zeros((len(block), width))
            matrix[
                np.arange(width) < pc.list_value_length(block["x"]).to_numpy()[:, None]
            ] = block["x"].flatten()
            yield block, matrix - integer_part - fractional_part

    def deviation(self, vector: Column) -> Column:
        """Return the exact squared distance from the mean times `n` squared, or null on 64-bit overflow."""

        def subtract_scaled_mean(entry: Column, total: Column) -> Column:
            return F.try_subtract(
                F.try_multiply(F.coalesce(entry, F.lit(0)), F.lit(self.n)), total
            )

        diffs = F.zip_with(
            vector,
            F.lit(list(map(str, self.sums))).try_cast("array<bigint>"),
            subtract_scaled_mean,
        )
        return F.aggregate(
            diffs,
            F.lit(0).cast("long"),
            lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
        )


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted PCA whitening model.

    Attributes:
        centre: The mean of the vectors.
        components: Unit eigenvectors of the covariance as columns, signed so the largest-magnitude entry is positive.
        variances: The corresponding eigenvalues, in descending order.
        total_variance: The trace of the covariance.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int | None = None) -> Whitening:
        """Fit on the `x` and `weight` columns. Zero-variance components cannot be scaled and are dropped."""
        centroid = Centroid.of(vectors)
        covariance = _covariance(vectors, centroid)
        variances, components = np.linalg.eigh(covariance)
        tolerance = variances.max(initial=0) * len(variances) * np.finfo(np.float64).eps
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
        signs = [
            np.sign(component[np.abs(component).argmax()])
            for component in components.T[top_indices]
        ]
        return cls(
            centroid,
            components[:, top_indices] * signs,
            variances[top_indices],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add the `whitened` coordinates of `x`, which must not have more dimensions than the fitted vectors."""
        centroid = self.centre
        projection = self.components / np.sqrt(self.variances)

        def project(batches: Batches) -> Iterator[Columns]:
            for block, centred in centroid.blocks(batches):
                yield *block.columns, _as_lists(centred @ projection)

        return map_batches(
            vectors,
            project,
            vectors.withColumn("whitened", F.lit(None).cast("array<double>")).schema,
        )


class WhitenedEmbeddings(NamedTuple):
    """The result of whitening a table of embeddings.

    Attributes:
        model: The fitted whitening model.
        vectors: The distinct vectors, with `key`, `x`, `copies`, `weight` and `whitened`.
        rows: Each row's `vec_id` and its join `key` into `vectors`.
    """

    model: Whitening
    vectors: DataFrame
    rows: DataFrame

    def by_row(self, *extra_columns: Column) -> DataFrame:
        """Return each row's `vec_id` and `whitened` coordinates, plus `extra_columns` evaluated on `vectors`."""
        return skew_join(
            self.rows, self.vectors.select("key", "whitened", *extra_columns), "key"
        ).drop("key")

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        width = len(self.model.variances)

        def centre_batches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                whitened = (
                    batch["whitened"].flatten().to_numpy().reshape(len(batch), width)
                )
                yield whitened - mean, batch["weight"].to_numpy()

        if not width:
            return 0.0
        sums = self.vectors.agg(
            *[F.sum(F.col("whitened")[i] * F.col("weight")) for i in range(width)]
        ).first()
        mean = np.array(sums) / self.model.centre.n
        covariance = (
            _weighted_gram_matrix(
                self.vectors.select("whitened", "weight"), centre_batches, width
            )
            / self.model.centre.n
        )
        return float(np.abs(covariance - np.eye(width)).max())


def whiten_embeddings(
    embeddings: DataFrame,
    n_components: int | None = None,
    count_copies: bool = False,
    scale: int = QUANTIZATION_SCALE,
) -> WhitenedEmbeddings:
    """Fit a whitening model on the `embedding` column and apply it to the same rows.

    Each entry `c` is quantized to `floor(scale * c)`, clamped to the 64-bit integer range. Rows whose vector is
    null or has a null or non-finite entry are dropped. Shorter vectors are zero-padded to the longest length.
    Rows with null or duplicate ids are preserved. Other columns are ignored. Empty input returns no rows, and a
    single distinct vector yields no components. For tied eigenvalues, the choice of orthogonal basis is arbitrary.

    Args:
        n_components: Maximum number of components to keep. Defaults to all.
        count_copies: Whether to weight each vector by its row count. By default distinct vectors have equal weight,
            so heavily duplicated vectors do not bias the fit.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda entry: F.abs(entry) < float("inf"))
    quantized = F.transform(values, lambda entry: F.floor(entry * scale)).alias("x")
    rows = embeddings.where(is_finite).select("vec_id", quantized)
    rows = materialize(rows.withColumn("key", text_digest(F.col("x").cast("string"))))
    distinct_vectors = rows.groupBy("key", "x").agg(F.count("*").alias("copies"))
    distinct_vectors = materialize(
        distinct_vectors.withColumn(
            "weight", F.col("copies") if count_copies else F.lit(1).cast("long")
        )
    )
    model = Whitening.fit(distinct_vectors, n_components)
    return WhitenedEmbeddings(
        model, materialize(model.apply(distinct_vectors)), rows.select("vec_id", "key")
    )


def leading_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten every embedding onto the top four principal components, with diagnostics for validating the fit."""
    result = whiten_embeddings(Corpus(spark, data_dir).embeddings, n_components=4)
    centroid = result.model.centre
    rows = result.by_row(centroid.deviation(F.col("x")).alias("deviation"))
    return rows.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(centroid.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(result.model.explained).cast("array<double>"), "at").alias(
            "explained"
        ),
        F.lit(result.identity_error()).alias("identity_error"),
    )


def _covariance(vectors: DataFrame, centroid: Centroid) -> np.ndarray:
    def centre_batches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (matrix, block["weight"].to_numpy())
            for block, matrix in centroid.blocks(batches)
        )

    return _weighted_gram_matrix(
        vectors.select("x", "weight"), centre_batches, len(centroid.sums)
    ) / max(centroid.n, 1)


def _weighted_gram_matrix(
    df: DataFrame, iter_blocks: _WeightedBlocks, width: int
) -> np.ndarray:
    """Sum `matrix.T @ diag(weights) @ matrix` over all blocks. Spark merges the per-task partial sums by matrix row."""

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        total = np.zeros((width, width))
        for matrix, weights in iter_blocks(batches):
            total += (matrix.T * weights) @ matrix
        if total.any():
            yield np.arange(width), _as_lists(total)

    partial_sums = map_batches(
        df, compute_partial_sums, "row int, products array<double>"
    )
    cells = partial_sums.repartition("row").select(
        "row", F.posexplode("products").alias("column", "product")
    )
    cells = cells.groupBy("row", "column").agg(F.sum("product").alias("product"))
    ordered_products = F.sort_array(F.collect_list(F.struct("column", "product")))[
        "product"
    ].alias("products")
    sums = cells.groupBy("row").agg(ordered_products).toArrow().sort_by("row")
    return (
        pc.list_flatten(sums["products"]).to_numpy().reshape(width, width)
        if len(sums)
        else np.zeros((width, width))
    )


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()
