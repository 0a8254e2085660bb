"""Tests that compare whitening with a reference singular value decomposition of the full matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import documents
from tests.support import assert_same_rows, read_table, records
from tillroll.llm.whitening import (
    MAX_DIMENSIONS,
    Centroid,
    leading_components,
    whiten_embeddings,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_reference_whitening(
    x: np.ndarray, x_train: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened `x` and the explained variance ratios, making each component's largest-magnitude entry positive."""
    _, singular_values, components = np.linalg.svd(
        x_train - x_train.mean(axis=0), full_matrices=False
    )
    components *= np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    whitened = (
        (x - x_train.mean(axis=0))
        @ components.T
        / singular_values
        * math.sqrt(len(x_train))
    )
    return whitened, singular_values**2 / (singular_values**2).sum()


@pytest.mark.parametrize("count_copies", [False, True])
def test_duplicate_vectors_are_deduplicated_or_weighted_by_count(
    spark, without_broadcast, count_copies
):
    vectors = np.random.default_rng(1).normal(size=(6000, 5)) * [5, 1, 3, 0.2, 2] + 1e6
    vectors[::3] = vectors[0] + 9
    result = whiten_embeddings(
        documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        count_copies=count_copies,
    )
    x = np.floor(256 * vectors)
    whitened, explained = compute_reference_whitening(
        x, x if count_copies else np.unique(x, axis=0)
    )
    assert result.vectors.count() == 4001 and result.model.centre.n == (
        6000 if count_copies else 4001
    )
    assert np.allclose(
        [row.whitened for row in sorted(result.by_row().collect())], whitened, atol=1e-7
    )
    assert (
        np.allclose(result.model.explained, explained, rtol=1e-9)
        and result.identity_error() < 1e-10
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [2.0, 0.0]),
        (1, [2.0, -0.0]),
        (None, [-2.0]),
        (3, [0.0, 1.0]),
        (4, [0.001, -1.0]),
    ]
    rows += [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [1.0, math.inf]),
        (9, [-math.inf, 1.0]),
    ]
    sqrt2 = math.sqrt(2)
    result = whiten_embeddings(documents(spark, rows, VECTORS_SCHEMA), n_components=4)
    assert_same_rows(
        result.by_row().select(
            "vec_id", F.col("whitened")[0], F.col("whitened")[1], F.size("whitened")
        ),
        [
            (1, sqrt2, 0.0, 2),
            (1, sqrt2, 0.0, 2),
            (None, -sqrt2, 0.0, 2),
            (3, 0.0, sqrt2, 2),
            (4, 0.0, -sqrt2, 2),
        ],
    )
    assert result.model.explained == pytest.approx([0.8, 0.2])


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [4.0, 8.0, 12.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
        ([[1e300], [-1e300], [3e38], [0.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    result = whiten_embeddings(documents(spark, enumerate(vectors), VECTORS_SCHEMA))
    assert [len(row.whitened) for row in result.by_row().collect()] == [
        n_components
    ] * len(vectors)
    assert result.identity_error() < 1e-12


def test_deviation_is_exact_or_null_on_overflow(spark):
    df = spark.createDataFrame(
        [([3_000_001, 0],), ([1],), ([1 << 40, 0],)], "x array<bigint>"
    )
    deviations_df = df.select(Centroid(1000, (7, 5)).deviation(F.col("x")))
    assert_same_rows(deviations_df, [(3_000_000_993**2 + 25,), (993**2 + 25,), (None,)])


def test_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        whiten_embeddings(
            documents(spark, [(1, [0.5] * (MAX_DIMENSIONS + 1))], VECTORS_SCHEMA)
        )


def test_leading_components_job_matches_reference(spark, medium):
    rows = sorted(read_table(medium, "embeddings"), key=lambda row: row["vec_id"])
    x = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(np.int64)
    x_train = np.unique(x, axis=0)
    whitened, explained = compute_reference_whitening(x, x_train)
    deviations = ((len(x_train) * x - x_train.sum(axis=0)) ** 2).sum(axis=1)
    actual = records(leading_components(spark, medium).orderBy("vec_id", "component"))
    assert [
        (row["vec_id"], row["component"], row["n"], row["deviation"]) for row in actual
    ] == [
        (row["vec_id"], component, len(x_train), deviation)
        for row, deviation in zip(rows, deviations, strict=True)
        for component in (1, 2, 3, 4)
    ]
    assert np.allclose(
        [row["whitened"] for row in actual], whitened[:, :4].ravel(), atol=1e-9
    )
    assert np.allclose(
        [row["explained"] for row in actual],
        np.tile(explained[:4], len(rows)),
        rtol=1e-9,
    )
    assert (
        len({row["identity_error"] for row in actual}) == 1
        and actual[0]["identity_error"] < 1e-10
    )
