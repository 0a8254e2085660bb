"""Vectorized word splitting for batches of text, and hashing of word and character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.ragged import RaggedArray, lengths_to_bounds, concat_ranges

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class SpanHasher:
    """Constant-time polynomial hashing of any span of a hash sequence. Equal spans hash equally at any position."""

    def __init__(self, hashes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
        )
        self._prefixes = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Words are delimited by ASCII whitespace and are case-insensitive. A null text has no words.

    Attributes:
        bounds: The index of each text's first word, followed by the total word count.
        codes: Each word's index in `vocabulary`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._bytes = RaggedArray.from_binary(_append_suffix(texts, "\n"))
        data = self._bytes.values
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self._starts, self._bytes.bounds)
        encoded = (
            RaggedArray(
                data[is_word_byte], lengths_to_bounds(self._ends - self._starts)
            )
            .to_binary()
            .dictionary_encode()
        )
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = pc.utf8_lower(encoded.dictionary.cast(pa.string()))

    @cached_property
    def hash_spans(self) -> SpanHasher:
        """A hasher for word spans, given their start and end word indices."""
        vocab_bytes = RaggedArray.from_binary(self.vocabulary)
        hashes = SpanHasher(mix64(np.arange(256))[vocab_bytes.values])(
            vocab_bytes.bounds[:-1], vocab_bytes.bounds[1:]
        )
        return SpanHasher(hashes.view(np.uint64)[self.codes])

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """The index of each non-blank line's first word, followed by the total word count."""
        return np.union1d(
            [0],
            np.searchsorted(self._starts, np.flatnonzero(self._bytes.values == 0x0A)),
        )

    def shingles(
        self,
        size: int,
        starts: np.ndarray | None = None,
        ends: np.ndarray | None = None,
    ) -> RaggedArray:
        """Hash every `size`-word shingle in each text or given span. Shorter non-empty spans yield one shingle."""
        if starts is None:
            starts, ends = self.bounds[:-1], self.bounds[1:]
        counts = np.maximum(ends - starts - size + 1, ends > starts)
        shingle_starts = concat_ranges(starts, counts)
        return RaggedArray(
            self.hash_spans(
                shingle_starts,
                np.minimum(shingle_starts + size, np.repeat(ends, counts)),
            ),
            lengths_to_bounds(counts),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def code_points(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self._bytes.values & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [
                self._bytes.bounds[self.text_of(starts)],
                self._starts[starts],
                self._ends[ends - 1],
            ]
        )
        text_start, span_start, span_end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return span_start - text_start, span_end - text_start


class Spellings:
    """The letter sequences in each vocabulary word, each padded with a boundary marker on both sides."""

    def __init__(self, vocabulary: pa.Array) -> None:
        padded = _append_suffix(vocabulary, " ")
        joined = " " + RaggedArray.from_binary(padded).values.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_letter = _letter_table().take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(is_letter))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2] + 2
        self._bounds = np.searchsorted(
            self._starts, lengths_to_bounds(pc.utf8_length(padded).to_numpy())
        )
        self._hash_spans = SpanHasher(mix64(code_points * is_letter))

    def stems(self, prefix_lengths: Sequence[int]) -> RaggedArray:
        """Hash each word's full letter sequences and their prefixes, skipping lengths that exceed the sequence."""
        ends = np.column_stack(
            [self._ends, self._starts[:, None] + 1 + np.array(prefix_lengths)]
        )
        in_bounds = ends < self._ends[:, None]
        in_bounds[:, 0] = True
        counts = in_bounds.sum(axis=1)
        return RaggedArray(
            self._hash_spans(np.repeat(self._starts, counts), ends[in_bounds]),
            lengths_to_bounds(counts)[self._bounds],
        )

    def ngrams(self, size: int) -> RaggedArray:
        """Hash the character n-grams of length `size` in each word's letter sequences, including boundary markers."""
        counts = np.maximum(self._ends - self._starts - size + 1, 0)
        ngram_starts = concat_ranges(self._starts, counts)
        return RaggedArray(
            self._hash_spans(ngram_starts, ngram_starts + size),
            lengths_to_bounds(counts)[self._bounds],
        )


def _append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", suffix
    )


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table of letters and combining marks in the Basic Multilingual Plane. The last entry is False."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(1 << 16)
        ]
    )
