"""Suffix array construction by mergesort, with comparisons based on polynomial prefix hashes.

Prefix hashes allow any two substrings to be tested for equality in constant time. A binary search
with that test finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. Hashes can collide, so the final order is verified against the raw bytes.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flightmarts.llm.arrays import mark_run_starts, splitmix64_mix, ranges

# Modulo 2**64, some much longer strings collide under every base, so the sort could retry forever.
MAX_DEPTH = 512

_VERIFY_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of ``data`` that begin at ``starts`` and are truncated to ``lengths`` bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def build_suffix_array(
    suffixes: Suffixes, group_keys: np.ndarray, base: int = 0x9E3779B97F4A7C15
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by group and text.

    Returns the sorted indices and a mask of the suffixes that differ from their predecessor.
    Suffixes with different ``group_keys`` are never compared and are treated as distinct. If a hash
    collision under ``base`` produces an incorrect order, the sort is retried with another base.
    """
    group_order = np.argsort(group_keys)
    is_run_start = mark_run_starts(group_keys[group_order])
    non_first = np.flatnonzero(~is_run_start)
    if not len(non_first):
        return group_order, is_run_start
    for attempt in count(1):
        order = _mergesort(
            _SuffixComparator.of(suffixes, base),
            group_order,
            np.flatnonzero(is_run_start),
        )
        comparisons = _compare_bytes(suffixes, order[non_first - 1], order[non_first])
        if (comparisons >= 0).all():
            break
        base = int(splitmix64_mix(np.array([attempt]))[0]) | 1
    is_run_start[non_first] = comparisons > 0
    return order, is_run_start


@dataclass(frozen=True)
class _SuffixComparator:
    suffixes: Suffixes
    powers: np.ndarray
    prefix_hashes: np.ndarray

    @classmethod
    def of(cls, suffixes: Suffixes, base: int) -> Self:
        powers = np.cumprod(np.full(len(suffixes.data) + 1, base, np.uint64))
        prefix_hashes = np.zeros_like(powers)
        np.cumsum(suffixes.data * powers[:-1], out=prefix_hashes[1:])
        return cls(suffixes, powers, prefix_hashes)

    def agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Test substring hashes for equality, scaling each by the other's leading power."""
        hashes, powers = self.prefix_hashes, self.powers
        hash_a = hashes[a + length] - hashes[a]
        hash_b = hashes[b + length] - hashes[b]
        return hash_a * powers[b] == hash_b * powers[a]

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of the text at offsets ``a`` and ``b``, capped at ``limit``."""
        low = np.where(self.agree(a, b, limit), limit, 0)
        high = limit.copy()
        while len(active := np.flatnonzero(high - low > 1)):
            middle = (low[active] + high[active]) // 2
            is_match = self.agree(a[active], b[active], middle)
            low[active[is_match]] = middle[is_match]
            high[active[~is_match]] = middle[~is_match]
        return low

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before its ``right`` counterpart."""
        data = self.suffixes.data
        starts = self.suffixes.starts
        lengths = self.suffixes.lengths
        a = starts[left]
        b = starts[right]
        limit = np.minimum(lengths[left], lengths[right])
        lcp = self.common_extension(a, b, limit)
        is_byte_less = data.take(a + lcp, mode="clip") < data.take(b + lcp, mode="clip")
        return np.where(lcp == limit, lengths[left] < lengths[right], is_byte_less)


def _mergesort(
    comparator: _SuffixComparator, group_order: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Mergesort all groups at once, bottom-up. Runs already in order cost one comparison."""
    order = group_order.copy()
    sizes = np.diff(group_starts, append=len(group_order))
    width = 1
    while (unsorted := sizes > width).any():
        group_starts = group_starts[unsorted]
        sizes = sizes[unsorted]
        merge_counts = (sizes + width - 1) // (2 * width)
        left = np.repeat(group_starts, merge_counts) + 2 * width * ranges(
            0, merge_counts
        )
        end = np.minimum(
            left + 2 * width, np.repeat(group_starts + sizes, merge_counts)
        )
        needs_merge = comparator.precedes(order[left + width], order[left + width - 1])
        _merge(comparator, order, left[needs_merge], end[needs_merge], width)
        width *= 2
    return order


def _merge(
    comparator: _SuffixComparator,
    order: np.ndarray,
    left: np.ndarray,
    end: np.ndarray,
    width: int,
) -> None:
    """Merge pairs of runs in place, binary searching the left run for each right-run suffix."""
    counts = end - left - width
    right_suffixes = order[ranges(left + width, counts)]
    low = np.repeat(left, counts)
    high = low + width
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_less = comparator.precedes(right_suffixes[active], order[middle])
        high[active[is_less]] = middle[is_less]
        low[active[~is_less]] = middle[~is_less] + 1
    # A hash collision can leave insertion points out of order; the running max avoids losing suffixes.
    destinations = np.maximum.accumulate(low) + ranges(0, counts)
    slots = ranges(left, end - left)
    left_suffixes = order[ranges(left, np.full(len(left), width))]
    order[np.delete(slots, np.searchsorted(slots, destinations))] = left_suffixes
    order[destinations] = right_suffixes


def _compare_bytes(
    suffixes: Suffixes, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compare raw suffix bytes: positive if ``right`` sorts later, 0 if equal, else negative."""
    depth = int(suffixes.lengths.max()) + 1
    texts = sliding_window_view(
        np.append(suffixes.data, np.zeros(depth, np.uint8)), depth
    )
    comparisons = np.empty(len(left), np.int64)
    for start in range(0, len(left), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        a, b = (texts[suffixes.starts[side[batch]]] for side in (left, right))
        length_a, length_b = (suffixes.lengths[side[batch]] for side in (left, right))
        mismatches = a != b
        mismatches[:, -1] = True
        rows = np.arange(len(a))
        lcp = mismatches.argmax(axis=1)
        byte_diff = b[rows, lcp].astype(np.int64) - a[rows, lcp]
        min_length = np.minimum(length_a, length_b)
        comparisons[batch] = np.where(lcp < min_length, byte_diff, length_b - length_a)
    return comparisons
