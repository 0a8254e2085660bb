"""Two-stage suffix array construction and longest common prefix (LCP) computation for one shard of bytes.

Only S-type suffixes (those smaller than their successors) are sorted by comparison. The rest are L-type:
one byte followed by a smaller suffix, so their order is induced in a single scan over the first-byte
buckets. See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999), and
Ko and Aluru, "Space Efficient Linear Time Construction of Suffix Arrays" (2003).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.ragged import concat_ranges

_PAIRS_PER_BATCH = 2048


class SuffixArray:
    """Sorts and compares the suffixes of `data` by their first `depth` bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        # The padding adds a sentinel S-type suffix, so every run of L-type suffixes terminates.
        self._data = np.concatenate(
            [data, np.frombuffer(b"\x00" + b"\xff" * depth, np.uint8)]
        )
        self._heads = sliding_window_view(self._data, depth)
        self._depth = depth

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Return the suffix array for `starts`, which must be distinct and at least `depth` bytes from the end."""
        is_requested = np.zeros(len(self._data), bool)
        is_requested[starts] = True
        is_s_type = self._smaller_than_successor()
        is_included = _extend_to_s_type(is_requested, is_s_type)
        order = self._induce(
            self._sort_directly(np.flatnonzero(is_included & is_s_type)),
            is_included & ~is_s_type,
        )
        return order[is_requested[order]]

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the LCP length, capped at `depth`, of each pair of adjacent suffixes in `order`."""
        lcp = np.empty(max(len(order) - 1, 0), np.int64)
        for offset in range(0, len(lcp), _PAIRS_PER_BATCH):
            prefixes = self._heads[order[offset : offset + _PAIRS_PER_BATCH + 1]]
            differs = prefixes[1:] != prefixes[:-1]
            first_diff = differs.argmax(axis=1)
            lcp[offset : offset + len(first_diff)] = np.where(
                differs[np.arange(len(first_diff)), first_diff], first_diff, self._depth
            )
        return lcp

    def _smaller_than_successor(self) -> np.ndarray:
        """Return the S-type mask. All positions in a run of equal bytes take their type from the byte after the run."""
        run_ends = np.flatnonzero(self._data[:-1] != self._data[1:])
        run_is_s_type = self._data[run_ends] < self._data[run_ends + 1]
        return np.concatenate(
            [
                np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)),
                np.zeros(self._depth, bool),
            ]
        )

    def _sort_directly(self, starts: np.ndarray) -> np.ndarray:
        return starts[
            np.argsort(
                self._heads[starts].view(f"V{self._depth}").ravel(), kind="stable"
            )
        ]

    def _induce(self, sorted_s_type: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Scan buckets in ascending order, adding each suffix's L-type predecessor to a later bucket's L-type section."""
        s_buckets = dict(self._by_first_byte(sorted_s_type))
        l_buckets: dict[int, list[np.ndarray]] = {}
        order = [sorted_s_type[:0]]
        for byte in range(256):
            parts = (
                [self._with_runs(np.concatenate(l_buckets.pop(byte)), is_l_type)]
                if byte in l_buckets
                else []
            )
            parts += [s_buckets[byte]] if byte in s_buckets else []
            if not parts:
                continue
            order += parts
            predecessors = np.concatenate(parts) - 1
            for target_byte, induced in self._by_first_byte(
                predecessors[
                    is_l_type[predecessors] & (self._data[predecessors] > byte)
                ]
            ):
                l_buckets.setdefault(target_byte, []).append(induced)
        return np.concatenate(order)

    def _with_runs(self, l_bucket: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Induce the L-type suffixes that fall in the same bucket. Longer runs of the bucket's byte sort later."""
        levels, byte = [l_bucket], self._data[l_bucket[0]]
        while len(levels[-1]):
            predecessors = levels[-1] - 1
            levels.append(
                predecessors[
                    is_l_type[predecessors] & (self._data[predecessors] == byte)
                ]
            )
        return np.concatenate(levels)

    def _by_first_byte(self, starts: np.ndarray) -> list[tuple[int, np.ndarray]]:
        first_bytes = self._data[starts]
        grouped = starts[np.argsort(first_bytes, kind="stable")]
        counts = np.bincount(first_bytes)
        ends = np.cumsum(counts)
        return [
            (byte, grouped[ends[byte] - counts[byte] : ends[byte]])
            for byte in np.flatnonzero(counts).tolist()
        ]


def _extend_to_s_type(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend each requested range to the next S-type suffix, since L-type suffixes are induced from their successors."""
    range_ends = np.flatnonzero(is_requested[:-1] & ~is_requested[1:])
    s_positions = np.flatnonzero(is_s_type)
    is_included = is_requested.copy()
    extended_ends = s_positions[np.searchsorted(s_positions, range_ends)]
    is_first = np.diff(extended_ends, prepend=-1) > 0
    is_included[
        concat_ranges(range_ends[is_first] + 1, (extended_ends - range_ends)[is_first])
    ] = True
    return is_included
