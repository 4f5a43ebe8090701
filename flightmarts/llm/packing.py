"""Pack documents into training sequences using first-fit decreasing within random groups.

Each group is a random sample of a few thousand documents. Its lengths vary enough to fill nearly
every sequence, it fits in one task, and documents are not clustered by source or id range.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.arrays import Ragged, splitmix64_mix, ranges
from flightmarts.llm.corpus import KEY_COLUMNS, to_keyed_documents, estimate_text_bytes
from flightmarts.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    split_text_batches,
)
from flightmarts.llm.tokenizing import (
    ENCODED_BYTES,
    TOKEN_ID_DTYPE,
    Encoding,
    clear_encoder_cache,
)

SEQUENCE_LENGTH = 4096
GROUP_BYTES = 8 << 20

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint"

# Per-row overhead on top of the text; this also bounds the size of groups of empty documents.
_ROW_BYTES = 64
_SEQUENCES_PER_GROUP = 1 << 32


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document chunk, assigned to a sequence of at most ``length`` tokens.

    Only documents longer than a sequence are split, into full-length chunks and one remainder.
    The columns are ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids`` (encoded as
    ``TOKEN_ID_DTYPE``). Each group holds about ``group_bytes`` of text. Sequence ids are unique
    but not consecutive.

    Null text is treated as empty and contains only the EOS token. All rows are packed, including
    duplicates and rows with a null id. Chunks of equal length are ordered deterministically by
    ``seed`` and content.
    """
    groups = max(1, math.ceil(estimate_text_bytes(documents, _ROW_BYTES) / group_bytes))
    hashed_documents = to_keyed_documents(documents).select(
        "doc_id", "text", F.xxhash64(*KEY_COLUMNS, F.lit(seed)).alias("draw")
    )
    chunks = map_partitions(
        hashed_documents,
        partial(_chunk_documents, encoding, length, groups),
        f"group bigint, draw bigint, {_CHUNK_SCHEMA}, ids binary",
    )
    return map_groups(
        chunks,
        "group",
        partial(_pack_group, encoding.dtype, length),
        f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint, ids binary",
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one row per sequence.

    The columns are ``sequence_id``, ``doc_ids``, ``offsets``, ``n_tokens`` and ``ids``.
    ``ids`` is padded to ``length``, unless ``n_tokens`` is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        length - F.col("n_tokens")
    )
    pad_hex = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    token_bytes = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
        F.concat(token_bytes, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))).alias(
            "ids"
        ),
    )


class BinCapacityTree:
    """A tournament tree: leaves hold each bin's free capacity, inner nodes their children's max."""

    def __init__(self, count: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, in O(log n). Return the bin index and offset."""
        free_capacity, node = self._room, 1
        if free_capacity[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (free_capacity[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_capacity[node]
        free_capacity[node] -= size
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return placement


def _chunk_documents(
    encoding: Encoding, length: int, groups: int, batches: Batches
) -> Iterator[Columns]:
    """Tokenize and chunk the documents, and assign each chunk to a group by hash.

    Hashes depend on content rather than row order, so a retried task assigns the same chunks to
    the same groups. Duplicate rows are salted to avoid skewing one group.
    """
    occurrences = Counter()
    partition_id = TaskContext.get().partitionId()

    def next_salt(row_hash: int) -> int:
        occurrences[row_hash] += 1
        return (
            0
            if occurrences[row_hash] == 1
            else partition_id << 32 | occurrences[row_hash]
        )

    for batch in split_text_batches(batches, ENCODED_BYTES):
        token_ids, hashes = encoding.encode(batch["text"]), batch["draw"].to_numpy()
        hashes = splitmix64_mix(hashes) + splitmix64_mix(
            np.array([next_salt(row_hash) for row_hash in hashes.tolist()])
        )
        chunk_counts = -(-token_ids.lengths // length)
        row_indices = np.repeat(np.arange(len(token_ids)), chunk_counts)
        starts = length * ranges(0, chunk_counts)
        chunks = Ragged(
            token_ids.values,
            np.append(token_ids.offsets[row_indices] + starts, len(token_ids.values)),
        )
        hashes = splitmix64_mix(hashes[row_indices] + starts.view(np.uint64))
        yield {
            "group": (hashes % groups).view(np.int64),
            "draw": hashes.view(np.int64),
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": chunks.lengths,
            "doc_tokens": token_ids.lengths[row_indices],
            "ids": chunks.to_binary(),
        }


def _pack_group(dtype: np.dtype, length: int, batches: Batches) -> Iterator[Columns]:
    clear_encoder_cache()
    sort_keys = [("length", "descending"), ("draw", "ascending")]
    chunks = pa.concat_batches(list(batches)).sort_by(sort_keys)
    bins = BinCapacityTree(len(chunks), length)
    bin_indices, offsets = np.array(
        [bins.place(size) for size in chunks["length"].to_pylist()]
    ).T
    token_ids = Ragged.from_binary(chunks["ids"], dtype)
    yield {
        name: chunks[name] for name in ("doc_id", "start", "length", "doc_tokens")
    } | {
        "sequence_id": chunks["group"].to_numpy() * _SEQUENCES_PER_GROUP + bin_indices,
        "offset": offsets,
        "ids": token_ids.with_values(
            token_ids.values.astype(TOKEN_ID_DTYPE)
        ).to_binary(),
    }
