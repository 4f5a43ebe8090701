"""Minimal perfect hash function based on multi-level bit arrays (BBHash, Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from flightmarts.llm.arrays import splitmix64_mix, lengths_to_offsets

BITS_PER_UNPLACED_KEY = 2


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute a 64-bit hash for each row of a matrix of 64-bit integers."""
    hashes = splitmix64_mix(np.full(len(keys), seed))
    for column in keys.T:
        hashes = splitmix64_mix(hashes + column.astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, using about 3.3 bits per key.

    Each key sets a bit in the first level where it has no hash collision. Its slot is the rank of
    that bit (the number of set bits before it). A lookup probes fewer than two levels on average.
    """

    words: np.ndarray
    level_bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build the hash function from a matrix of 64-bit integers with one key per row."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            level_size = -(-BITS_PER_UNPLACED_KEY * len(keys) // 64) * 64
            bit_indices = (hash_keys(keys, len(levels) + 1) % level_size).astype(
                np.int64
            )
            levels.append(np.bincount(bit_indices, minlength=level_size) == 1)
            keys = keys[~levels[-1][bit_indices]]
        packed = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            packed.view("<u8"), np.array([len(level) for level in levels], np.int64)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, level_size in enumerate(self.level_bits.tolist(), 1):
            word_idx, bit_idx = np.divmod(
                level_offset + hash_keys(keys[pending], level) % level_size, 64
            )
            is_set = (self.words[word_idx] >> bit_idx) & 1 == 1
            rank_in_word = np.bitwise_count(self.words[word_idx] & ((1 << bit_idx) - 1))
            slots[pending[is_set]] = (self._taken_before[word_idx] + rank_in_word)[
                is_set
            ]
            pending = pending[~is_set]
            level_offset = level_offset + level_size
            if not len(pending):
                break
        return slots

    @cached_property
    def _taken_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))
