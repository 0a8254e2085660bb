"""MinHash signatures, LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.ragged import RaggedArray
from tillroll.llm.words import mix64

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Each MinHash value is truncated to 16 bits, so unrelated values collide with probability 1/65,536.
_VALUE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LshBanding:
    """LSH banding for signatures of `bands` * `rows` values. Two texts collide if any band matches exactly."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, max_miss_rate: float, max_values: int
    ) -> LshBanding:
        """Return the most selective banding within `max_values` that meets `max_miss_rate` at the threshold."""
        if not 0 < threshold <= 1:
            raise ValueError("A similarity threshold lies above 0 and up to 1")
        for rows in range(max_values, 0, -1):
            for bands in range(1, max_values // rows + 1):
                if cls(bands, rows).miss_chance(threshold) <= max_miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_values} values cannot find pairs of similarity {threshold} that surely"
        )

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in no band (a false negative)."""
        return math.pow(1 - similarity**self.rows, self.bands)

    def sign(self, shingles: RaggedArray) -> np.ndarray:
        """Compute a MinHash signature for each row of shingle hashes. Empty rows get all-zero signatures."""
        hashes = shingles.values.astype(np.uint32) | np.uint32(1)
        non_empty = shingles.lengths > 0
        starts = shingles.bounds[:-1][non_empty]
        permuted = np.empty_like(hashes)
        factors = mix64(np.arange(self.n_values)).astype(np.uint32) | np.uint32(1)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in factors
        ]
        signatures = np.zeros((len(shingles), self.n_values), _VALUE_TYPE)
        signatures[non_empty] = np.stack(min_hashes, axis=1) >> 1
        return signatures

    def to_cells(self, signatures: np.ndarray) -> pa.Array:
        """Serialize signatures to an Arrow binary array."""
        return RaggedArray(
            signatures.reshape(-1), np.arange(len(signatures) + 1) * self.n_values
        ).to_binary()

    def from_cells(self, serialized: pa.Array) -> np.ndarray:
        """Deserialize signatures from an Arrow binary array."""
        return RaggedArray.from_binary(serialized, _VALUE_TYPE).values.reshape(
            -1, self.n_values
        )

    def buckets(self, signature: Column) -> Column:
        """Return one LSH bucket hash per band of a binary signature."""
        band_bytes = self.rows * _VALUE_TYPE.itemsize
        return F.array(
            *[
                F.xxhash64(
                    F.lit(i), F.substring(signature, i * band_bytes + 1, band_bytes)
                )
                for i in range(self.bands)
            ]
        )

    def colliding(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the columns of `pairs` whose signatures match in at least one band."""
        by_band = signatures.reshape(-1, self.bands, self.rows)
        has_collision = np.zeros(pairs.shape[1], bool)
        for band_hashes in (by_band * mix64(np.arange(self.rows))).sum(axis=2).T.copy():
            has_collision |= band_hashes[pairs[0]] == band_hashes[pairs[1]]
        return pairs[:, has_collision]


def jaccard(shingles: RaggedArray, pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity for each column of `pairs`, which must be sorted by first index."""
    encoded = pa.array(shingles.values).dictionary_encode()
    shingle_sets = RaggedArray(encoded.indices.to_numpy(), shingles.bounds).distinct()
    is_member = np.zeros(len(encoded.dictionary), bool)
    intersection_sizes = np.zeros(pairs.shape[1])
    for start, end in pairwise(
        [
            *np.flatnonzero(np.diff(pairs[0], prepend=-1)).tolist(),
            len(intersection_sizes),
        ]
    ):
        left_set = shingle_sets[pairs[0, start]]
        right_sets = shingle_sets.take(pairs[1, start:end])
        is_member[left_set] = True
        intersection_sizes[start:end] = np.add.reduceat(
            is_member[right_sets.values], right_sets.bounds[:-1], dtype=np.int32
        )
        is_member[left_set] = False
    return intersection_sizes / (
        shingle_sets.lengths[pairs].sum(axis=0) - intersection_sizes
    )
