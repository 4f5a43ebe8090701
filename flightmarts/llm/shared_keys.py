"""Find the hashes shared by multiple texts among the billions extracted from a corpus.

Most shingles and substrings occur only once and can be dropped after this step. Hashes are
shuffled in packed binary blocks, at about ten bytes per hash, rather than as individual rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmarts.llm.arrays import (
    Ragged,
    mark_run_starts,
    splitmix64_mix,
    reduce_over_runs,
)
from flightmarts.llm.tasks import (
    Batches,
    Columns,
    chunk_by_bytes,
    map_groups,
    map_texts,
)

KEYS_PER_BUCKET = 1 << 20

_HELD_BYTES = 24 << 20
_BLOCKS_SCHEMA = "bucket int, keys binary, owners binary"


def find_shared_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, Ragged]],
    expected_keys: int,
) -> DataFrame:
    """Return rows (``owner``, ``keys``) listing the keys each owner shares with any other owner.

    ``extract_keys`` returns an owner ID and distinct, uniformly distributed 64-bit keys for each
    row. Rows with the same owner must have the same keys. ``expected_keys`` is only used to choose
    the number of buckets.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(shuffle_partitions, math.ceil(expected_keys / KEYS_PER_BUCKET))
    blocks_by_key = map_texts(
        texts,
        lambda batch: _partition_by_key(*extract_keys(batch), buckets),
        _BLOCKS_SCHEMA,
    )
    blocks_by_owner = map_groups(
        blocks_by_key,
        "bucket",
        partial(_find_shared_in_bucket, buckets),
        _BLOCKS_SCHEMA,
    )
    return map_groups(
        blocks_by_owner,
        "bucket",
        _group_keys_by_owner,
        "owner bigint, keys array<bigint>",
    )


def _partition_by_key(row_owners: np.ndarray, rows: Ragged, buckets: int) -> Columns:
    """Partition a batch's entries into buckets by key.

    To limit skew, each key is sent to its unsalted bucket once per batch, however frequent it is.
    If it repeats within the batch, all its entries are also sent to a bucket chosen with a
    per-batch salt, where they are matched against each other.
    """
    row_owners, first_rows = np.unique(row_owners, return_index=True)
    rows = rows.take(first_rows)
    keys = rows.values
    owners = rows.spread(row_owners)
    order = np.argsort(keys)
    equals_previous = ~mark_run_starts(keys[order])
    is_first = np.ones(len(keys), bool)
    is_repeated = np.zeros(len(keys), bool)
    is_first[order[equals_previous]] = False
    is_repeated[order[equals_previous | np.roll(equals_previous, -1)]] = True

    indices = np.concatenate([np.flatnonzero(is_first), np.flatnonzero(is_repeated)])
    routes = np.concatenate(
        [keys[is_first], splitmix64_mix(keys[is_repeated] + keys.sum())]
    )
    return _build_bucket_blocks(keys[indices], owners[indices], routes, buckets)


def _find_shared_in_bucket(buckets: int, batches: Batches) -> Iterator[Columns]:
    """Find shared keys and partition them by owner, retaining one entry per key across chunks."""
    keys = owners = np.zeros(0, np.int64)
    for chunk in chunk_by_bytes(batches, _HELD_BYTES):
        keys = _concat_block_values(keys, chunk, "keys")
        owners = _concat_block_values(owners, chunk, "owners")
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        is_run_start = mark_run_starts(keys)
        is_shared = reduce_over_runs(
            np.logical_or, mark_run_starts(owners) & ~is_run_start, is_run_start
        )
        yield _build_bucket_blocks(
            keys[is_shared],
            owners[is_shared],
            splitmix64_mix(owners[is_shared]),
            buckets,
        )
        keys = keys[is_run_start]
        owners = owners[is_run_start]


def _group_keys_by_owner(batches: Batches) -> Iterator[Columns]:
    keys = owners = np.zeros(0, np.int64)
    for chunk in chunk_by_bytes(batches, _HELD_BYTES):
        keys = _concat_block_values(keys, chunk, "keys")
        owners = _concat_block_values(owners, chunk, "owners")
        order = np.argsort(owners)
        is_run_start = mark_run_starts(owners[order])
        unique_owners = owners[order][is_run_start]
        owner_keys = Ragged.from_runs(keys[order], is_run_start).distinct()
        keys = owner_keys.values
        owners = owner_keys.spread(unique_owners)
    yield {"owner": unique_owners, "keys": owner_keys.to_lists()}


def _build_bucket_blocks(
    keys: np.ndarray, owners: np.ndarray, routes: np.ndarray, buckets: int
) -> Columns:
    """Build one block per bucket, preserving entry order so runs of one owner compress well."""
    routes = (routes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(routes, kind="stable")
    is_run_start = mark_run_starts(routes[order])
    return {
        "bucket": routes[order][is_run_start].astype(np.int32),
        "keys": Ragged.from_runs(keys[order], is_run_start).to_binary(),
        "owners": Ragged.from_runs(owners[order], is_run_start).to_binary(),
    }


def _concat_block_values(
    accumulated: np.ndarray, blocks: list[pa.RecordBatch], name: str
) -> np.ndarray:
    return np.concatenate(
        [
            accumulated,
            *(Ragged.from_binary(batch[name], "i8").values for batch in blocks),
        ]
    )
