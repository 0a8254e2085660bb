"""A static rANS (range asymmetric numeral systems) entropy coder for token ids.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Ids
are split into independent blocks. Within a block, 32 interleaved coders share one stream of 32-bit
words. Each step is vectorized across all coders of all input blocks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from tillroll.llm.ragged import RaggedArray, lengths_to_bounds

LANES = 32
BLOCK_TOKENS = 512 * LANES
SCALE_BITS = 20

_WORD_BITS = 32
# Renormalization keeps coder states between this lower bound and 2 ** 63.
_MIN_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails checksum validation."""


@dataclass(frozen=True)
class EncodedBlocks:
    """Encoded blocks. Each stores its initial decoder `states`, so it can be decoded independently."""

    states: np.ndarray
    words: RaggedArray
    checksums: np.ndarray


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize `counts` to frequencies that sum to `2 ** SCALE_BITS`, with at least 1 for every nonzero count."""
    in_use = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(in_use.sum())
    if remaining_slots < 0:
        raise ValueError(f"More than 2 ** {SCALE_BITS} different ids cannot be coded")
    frequencies = in_use + (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks with one shared table of `frequencies`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        # Reserve an extra id to pad the last block. It spans all slots, so encoding it leaves the state unchanged.
        self._padding = len(frequencies)
        self._frequency = np.append(frequencies, 1 << SCALE_BITS)
        self._first_slot = np.append(lengths_to_bounds(frequencies)[:-1], 0)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(self, ids: np.ndarray) -> EncodedBlocks:
        """Encode a non-empty array of token ids. Every id must have a nonzero frequency."""
        n_blocks, n_steps = _get_block_shape(len(ids))
        padded = np.full(n_blocks * n_steps * LANES, self._padding, "<u4")
        padded[: len(ids)] = ids
        if not self._frequency.take(padded).all():
            raise ValueError("The frequency table lacks an id")
        grid = padded.reshape(n_blocks, n_steps, LANES)
        words = np.empty(grid.shape, "<u4")
        is_written = np.empty(grid.shape, bool)
        states = np.full((n_blocks, LANES), _MIN_STATE, "<i8")
        for step in reversed(range(n_steps)):
            frequency = self._frequency.take(grid[:, step])
            is_written[:, step] = overflows = states >> (63 - SCALE_BITS) >= frequency
            words[:, step] = states
            quotient, remainder = np.divmod(
                np.where(overflows, states >> _WORD_BITS, states), frequency
            )
            states = (
                (quotient << SCALE_BITS)
                + remainder
                + self._first_slot.take(grid[:, step])
            )
        streams = RaggedArray(
            words[is_written], lengths_to_bounds(is_written.sum(axis=(1, 2)))
        )
        return EncodedBlocks(states, streams, _compute_checksums(padded[: len(ids)]))

    def decode(self, blocks: EncodedBlocks, n_ids: int) -> np.ndarray:
        """Decode `n_ids` token ids and verify every block's checksum. Only the last block may be partial."""
        n_blocks, n_steps = _get_block_shape(n_ids)
        grid = np.empty((n_blocks, n_steps, LANES), "<u4")
        states = blocks.states
        last_read = blocks.words.bounds[:-1, None] - 1
        words = np.append(blocks.words.values, np.uint32(0))
        for step in range(n_steps):
            slots = states & ((1 << SCALE_BITS) - 1)
            grid[:, step] = ids = self._id_of_slot.take(slots)
            states = (
                self._frequency.take(ids) * (states >> SCALE_BITS)
                + slots
                - self._first_slot.take(ids)
            )
            underflows = states < _MIN_STATE
            positions = last_read + np.cumsum(underflows, axis=1)
            states = np.where(
                underflows,
                (states << _WORD_BITS) | words.take(positions, mode="clip"),
                states,
            )
            last_read = positions[:, -1:]
        decoded = grid.reshape(-1)[:n_ids]
        if (
            corrupt_blocks := np.flatnonzero(
                _compute_checksums(decoded) != blocks.checksums
            )
        ).size:
            raise CorruptBlockError(
                f"The checksum of block {corrupt_blocks[0]} does not match"
            )
        return decoded


def _get_block_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of blocks and the number of steps in the longest block."""
    return -(-n_ids // BLOCK_TOKENS), -(-min(n_ids, BLOCK_TOKENS) // LANES)


def _compute_checksums(ids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            zlib.crc32(ids[start : start + BLOCK_TOKENS])
            for start in range(0, len(ids), BLOCK_TOKENS)
        ]
    )
