"""Vectorized tokenization of texts into 64-bit word and shingle hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightmarts.llm.arrays import (
    Ragged,
    sliding_uint64_view,
    splitmix64_mix,
    lengths_to_offsets,
    ranges,
)

# Lookup tables flagging the byte values that are part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

SHINGLE_WORDS = 5

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Word offsets and lengths in the ASCII-lowercased UTF-8 buffer of a batch of texts."""

    data: bytes
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Self:
        """Tokenize each text into maximal runs of ``word_bytes``. Null texts yield no words."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b" ", b""
        )
        raw = Ragged.from_binary(delimited)
        data = raw.values.tobytes().lower() + b" " * 8
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, Ragged(starts, np.searchsorted(starts, raw.offsets)), ends - starts
        )

    def heads(self, size: int) -> np.ndarray:
        """Pack each word's prefix of up to ``size`` bytes (at most 8) into a uint64."""
        mask = _PREFIX_MASKS[np.minimum(self.lengths, size)]
        return sliding_uint64_view(self.data)[self.starts.values] & mask

    def hashes(self) -> Ragged:
        """Hash each full word, returning one row per text."""
        hash_sums = splitmix64_mix(self.heads(8)) + self.lengths.view(np.uint64)
        long_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunk_counts)
        offsets = 8 * ranges(1, extra_chunk_counts)
        chunks = sliding_uint64_view(self.data)[
            self.starts.values[word_indices] + offsets
        ]
        chunks &= _PREFIX_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        hash_sums[long_indices] += Ragged(
            splitmix64_mix(splitmix64_mix(chunks) + splitmix64_mix(offsets)),
            lengths_to_offsets(extra_chunk_counts),
        ).sums()
        return self.starts.with_values(splitmix64_mix(hash_sums))


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Ragged:
    """Hash each window of ``size`` consecutive words, returning one row per text.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    word_hashes = Words.of(texts).hashes()
    offsets = lengths_to_offsets(np.maximum(word_hashes.lengths, size))
    padded = np.zeros(offsets[-1] + size, np.uint64)
    padded[ranges(offsets[:-1], word_hashes.lengths)] = word_hashes.values
    rolling_hashes = padded[:-size].copy()
    for step in range(1, size):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[step : step - size]
    counts = np.maximum(word_hashes.lengths - size + 1, word_hashes.lengths > 0)
    return Ragged(
        splitmix64_mix(rolling_hashes[ranges(offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def build_shingle_sets(
    texts: pa.Array, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, Ragged]:
    """Return each text's fingerprint and distinct shingles. Equal sets share a fingerprint."""
    shingle_sets = shingles(texts, size).distinct()
    return shingle_sets.sums().view(np.int64), shingle_sets
