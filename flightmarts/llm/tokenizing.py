"""Tokenization with a ``tokenizers`` file, using a cache to avoid re-encoding repeated words."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightmarts.llm.arrays import Ragged
from flightmarts.llm.tasks import decode_texts, release_memory

# Bytes of text encoded at a time. Larger batches have more repeated words to deduplicate.
ENCODED_BYTES = 4 << 20

REMEMBERED_BYTES = 32 << 20

# Operators return token ids as a binary value packed with this dtype, regardless of vocabulary.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_BATCH = 64

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PROBE_TEXT = "It's 12 345  km,\n to\t the   Café ́x; (New York) . 中 ж\n\nof the end "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition, serialized with the job, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Read a tokenizer's JSON file. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype (16 or 32 bits) that fits every token id."""
        return _get_encoder(self).dtype

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text without truncation or special tokens, then append ``end_id``.

        Null text is treated as empty.
        """
        ids = _get_encoder(self).encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        release_memory()
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids) + 1))


def clear_encoder_cache() -> None:
    """Free this worker's cached encoder once a job has finished encoding."""
    _get_encoder.cache_clear()


class _Encoder:
    """Splits text before each word's leading space and caches the token ids of recent chunks.

    Tokenizers that split on whitespace never merge across these boundaries. If splitting changes
    the encoding of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, encoding: Encoding):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max([encoding.end_id, *self._tokenizer.get_vocab().values()])
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))
        self._may_cut = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._may_cut = (
            self.encode(pa.array([_PROBE_TEXT])).values.tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> Ragged:
        raw = Ragged.from_binary(texts)
        data = raw.values
        is_boundary = np.zeros(len(raw.values) + 1, bool)
        if self._may_cut:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = True
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Ragged(data, boundaries).to_binary().dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, raw.offsets)]
        return Ragged(ids.values.to_numpy(), offsets.astype(np.int64))

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        """Return token ids for distinct chunks, moving hits to the front of the LRU cache."""
        chunk_indices = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(chunk_indices >= 0)
        unused = np.flatnonzero(chunk_indices < 0)
        misses = np.delete(np.arange(len(chunks)), chunk_indices[hits])
        order = np.concatenate([chunk_indices[hits], misses])
        ids = pa.concat_arrays(
            [self._known_ids.take(hits), *self._tokenize(chunks.take(misses))]
        )

        cached_chunks = pa.concat_arrays([chunks.take(order), self._known.take(unused)])
        cached_ids = pa.concat_arrays([ids, self._known_ids.take(unused)])
        capacity = (
            len(cached_chunks)
            * REMEMBERED_BYTES
            // max(cached_chunks.nbytes + cached_ids.nbytes, 1)
        )
        self._known, self._known_ids = cached_chunks[:capacity], cached_ids[:capacity]
        return ids.take(np.argsort(order))

    def _tokenize(self, chunks: pa.Array) -> list[pa.ListArray]:
        id_batches = []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            texts = decode_texts(chunks[start : start + _CHUNKS_PER_BATCH])
            results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            id_batches.append(
                pa.array([result.ids for result in results], self._known_ids.type)
            )
        return id_batches


@lru_cache(maxsize=1)
def _get_encoder(encoding: Encoding) -> _Encoder:
    """Return this Python worker's shared encoder, so that later tasks reuse its cache."""
    return _Encoder(encoding)
