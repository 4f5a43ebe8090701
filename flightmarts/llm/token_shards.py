"""Raw binary shards of token ids, each with a perfect-hash index for lookup by document.

A shard folder contains:

- ``<shard>.ids``: the documents' token ids, concatenated in ascending ``doc_id`` order, as
  little-endian unsigned 16- or 32-bit integers with no header.
- ``<shard>.index``: a numpy ``npz`` archive with the hash function, one ``SLOT_DTYPE`` record per
  document, and the keys in file order, which are only read during a full scan.
- ``manifest``: a Parquet table listing the shards in order.

Tasks write shards through PyArrow, using file names unique to each attempt. A shard is committed
only once the manifest lists it, so orphaned files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from io import BytesIO
from itertools import chain, count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmarts.llm.arrays import (
    Ragged,
    mark_run_starts,
    lengths_to_offsets,
    reduce_over_runs,
    ranges,
)
from flightmarts.llm.corpus import to_keyed_documents
from flightmarts.llm.perfect_hash import PerfectHash, hash_keys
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
from flightmarts.operators.ordered import OrderedGroups, row_number, running_sum
from flightmarts.storage.files import Folder

SHARD_TOKENS = 1 << 28
SHARD_DOCUMENTS = 1 << 20

# Offset and length are in tokens. The fingerprint rejects unknown keys that hash to the slot.
SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<u4")])

_SHARD_METADATA_SCHEMA = (
    "name string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = f"shard int, start bigint, {_SHARD_METADATA_SCHEMA}"
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, start bigint, n_tokens bigint, ids binary"
)

_FINGERPRINT_SEED = 0
_READ_BATCH_TOKENS = 1 << 21


class TokenShards:
    """A folder of shards on a file system accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.path}/manifest"
        )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoding: Encoding,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Tokenize all rows into a new folder, closing each shard once it reaches ``shard_tokens``.

        Null text is treated as empty and produces only the end-of-document token. Documents are
        never split across shards. Rows with the same id are all written, ordered by text hash, and
        null ids sort last. Empty input produces an empty manifest.
        """
        spark = documents.sparkSession
        path = path.rstrip("/")
        if Folder(spark, path).exists("manifest"):
            raise FileExistsError(f"{path} already holds shards")
        # Salt with the input partition id so that heavily duplicated rows can span several ranges.
        rows = to_keyed_documents(documents).withColumn(
            "origin", F.spark_partition_id()
        )
        sort_keys = (F.asc_nulls_last("doc_id"), "text_key", "origin")
        shard_metadata = map_partitions(
            rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            partial(_write_partition, path, encoding, shard_tokens),
            f"task int, part int, {_SHARD_METADATA_SCHEMA}",
        )
        ordered_shards = OrderedGroups.of(shard_metadata, [], ["task", "part"])
        ordered_shards.scan(
            number=row_number(), end=running_sum("n_tokens")
        ).rows().select(
            (F.col("number") - 1).cast("int").alias("shard"),
            (F.col("end") - F.col("n_tokens")).alias("start"),
            *shard_metadata.drop("task", "part").columns,
        ).write.parquet(
            f"{path}/manifest"
        )
        return cls(spark, path)

    def read(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``shard``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset, and ``ids`` is packed ``TOKEN_ID_DTYPE``.
        Every document is located through the index, so a full read also validates the index.
        """
        shards = self.manifest.repartitionById(max(self.manifest.count(), 1), "shard")
        return map_partitions(
            shards, partial(_scan_shards, self.path), _DOCUMENTS_SCHEMA
        )

    def look_up(self, requested_ids: DataFrame) -> DataFrame:
        """Return the rows of ``read`` for the requested ``doc_id`` values, using one seek each.

        Unknown and null ids are ignored. An id written multiple times returns all of its rows.
        """
        bounds = self.manifest.orderBy("shard").select("first_id", "last_id").toArrow()
        first_ids, last_ids = (column.to_numpy() for column in bounds.columns)

        def route_to_shards(batch: pa.RecordBatch) -> Columns:
            doc_ids = batch["doc_id"].to_numpy()
            first_shards = np.searchsorted(last_ids, doc_ids)
            shard_counts = (
                np.searchsorted(first_ids, doc_ids, side="right") - first_shards
            )
            return {
                "doc_id": np.repeat(doc_ids, shard_counts),
                "shard": ranges(first_shards, shard_counts),
            }

        distinct_ids = (
            requested_ids.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        )
        routed_ids = map_partitions(
            distinct_ids, partial(map, route_to_shards), "doc_id bigint, shard int"
        )
        requests = routed_ids.join(
            self.manifest.select("shard", "name", "start"), "shard"
        )
        return map_groups(
            requests, "shard", partial(_fetch_documents, self.path), _DOCUMENTS_SCHEMA
        )


class Shard:
    """Reader for a single shard, suitable for data loaders. Does not require Spark."""

    def __init__(self, folder: str, name: str):
        file_system, root = _resolve_file_system(folder)
        with file_system.open_input_stream(f"{root}/{name}.index") as file:
            self._index = np.load(BytesIO(file.read()))
        self._function = PerfectHash(self._index["words"], self._index["level_bits"])
        self._slots = self._index["slots"]
        self._dtype = np.dtype(str(self._index["dtype"]))
        self._payload = file_system.open_input_file(f"{root}/{name}.ids")

    def get(self, doc_id: int, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids with a constant-time lookup, or None if it is not found.

        ``occurrence`` is the zero-based index among rows with the same ``doc_id``.
        """
        _, slots = self.locate(_keys(np.array([doc_id]), occurrence))
        return (
            self.ids(int(slots["offset"][0]), int(slots["length"][0]))
            if len(slots)
            else None
        )

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys present in this shard and their slots."""
        slot_indices = self._function.slots(keys)
        slots = self._slots[slot_indices]
        is_present = (slot_indices >= 0) & (
            slots["fingerprint"] == hash_keys(keys, _FINGERPRINT_SEED)
        )
        return keys[is_present], slots[is_present]

    def all_keys(self) -> np.ndarray:
        """Return all keys in file order."""
        return self._index["keys"]

    def ids(self, offset: int, length: int) -> np.ndarray:
        """Read ``length`` token ids from the payload, starting at token ``offset``."""
        bytes_per_token = self._dtype.itemsize
        content = self._payload.read_at(
            length * bytes_per_token, offset * bytes_per_token
        )
        return np.frombuffer(content, self._dtype, length)

    def close(self) -> None:
        """Close the payload file."""
        self._payload.close()


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if ":" in folder.partition("/")[0]:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), str(Path(folder).absolute())


def _keys(
    doc_ids: np.ndarray, occurrences: np.ndarray | int, is_null: np.ndarray | int = 0
) -> np.ndarray:
    """Build index keys ``(doc_id, 2 * occurrence + is_null)``, which are unique within a shard."""
    return np.column_stack(
        [doc_ids, np.broadcast_to(2 * occurrences + is_null, doc_ids.shape)]
    )


def _write_partition(
    folder: str, encoding: Encoding, shard_tokens: int, batches: Batches
) -> Iterator[Columns]:
    file_system, root = _resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    slices = split_text_batches(batches, min(ENCODED_BYTES, shard_tokens))
    for part, first_batch in enumerate(slices):
        name = f"{partition_id:06d}-{part:03d}-{uuid.uuid4().hex}"
        entries = []
        n_tokens = 0
        n_documents = 0
        file_system.create_dir(root)
        with file_system.open_output_stream(f"{root}/{name}.ids") as payload:
            for batch in chain([first_batch], slices):
                token_ids = encoding.encode(batch["text"])
                payload.write(token_ids.values.data)
                is_null = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
                entries.append(
                    np.stack([batch["doc_rank"].to_numpy(), is_null, token_ids.lengths])
                )
                n_tokens, n_documents = n_tokens + len(
                    token_ids.values
                ), n_documents + len(token_ids)
                if n_tokens >= shard_tokens or n_documents >= SHARD_DOCUMENTS:
                    break
        ranks, is_null, lengths = np.concatenate(entries, axis=1)
        with file_system.open_output_stream(f"{root}/{name}.index") as index:
            index.write(_serialize_index(ranks, is_null, lengths, encoding.dtype))
        yield {
            "task": [partition_id],
            "part": [part],
            "name": [name],
            "first_id": ranks[:1],
            "last_id": ranks[-1:],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }


def _serialize_index(
    ranks: np.ndarray, is_null: np.ndarray, lengths: np.ndarray, dtype: np.dtype
) -> bytes:
    rows = np.arange(len(ranks))
    keys = _keys(
        ranks,
        rows - reduce_over_runs(np.minimum, rows, mark_run_starts(ranks, is_null)),
        is_null,
    )
    perfect_hash = PerfectHash.of(keys)
    slots = np.empty(len(keys), SLOT_DTYPE)
    slot_fields = [
        hash_keys(keys, _FINGERPRINT_SEED),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    ]
    slots[perfect_hash.slots(keys)] = np.rec.fromarrays(slot_fields, SLOT_DTYPE)
    arrays = {
        "words": perfect_hash.words,
        "level_bits": perfect_hash.level_bits,
        "slots": slots,
    }
    np.savez(archive := BytesIO(), **arrays, keys=keys, dtype=dtype.str)
    return archive.getvalue()


def _scan_shards(folder: str, batches: Batches) -> Iterator[Columns]:
    clear_encoder_cache()
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with closing(Shard(folder, entry["name"])) as shard:
            keys, slots = shard.locate(shard.all_keys())
            if len(keys) != entry["n_documents"]:
                raise ValueError(f"the index of shard {entry['name']} is damaged")
            yield from _read_document_batches(shard, entry, keys, slots)


def _fetch_documents(folder: str, batches: Batches) -> Iterator[Columns]:
    first_batch = next(batches)
    (entry,) = first_batch[:1].to_pylist()
    with closing(Shard(folder, entry["name"])) as shard:
        for batch in chain([first_batch], batches):
            doc_ids, occurrences = np.sort(batch["doc_id"].to_numpy()), count()
            while len(doc_ids):
                keys, slots = shard.locate(_keys(doc_ids, next(occurrences)))
                yield from _read_document_batches(shard, entry, keys, slots)
                doc_ids = keys[:, 0]


def _read_document_batches(
    shard: Shard, entry: dict, keys: np.ndarray, slots: np.ndarray
) -> Iterator[Columns]:
    """Read the located documents in batches of bounded size, coalescing adjacent reads."""
    offsets = slots["offset"]
    lengths = slots["length"].astype(np.int64)
    batch_starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(lengths)[:-1] // _READ_BATCH_TOKENS)
    )
    for rows in np.split(np.arange(len(keys)), batch_starts)[1:]:
        bounds = lengths_to_offsets(lengths[rows])
        read_starts = np.flatnonzero(mark_run_starts(offsets[rows] - bounds[:-1]))
        read_lengths = np.add.reduceat(lengths[rows], read_starts)
        token_ids = np.concatenate(
            list(
                map(
                    shard.ids,
                    offsets[rows][read_starts].tolist(),
                    read_lengths.tolist(),
                )
            )
        )
        yield {
            "doc_id": pa.array(keys[rows, 0], mask=keys[rows, 1] % 2 == 1),
            "shard": np.full(len(rows), entry["shard"]),
            "start": entry["start"] + offsets[rows],
            "n_tokens": lengths[rows],
            "ids": Ragged(token_ids.astype(TOKEN_ID_DTYPE), bounds).to_binary(),
        }
