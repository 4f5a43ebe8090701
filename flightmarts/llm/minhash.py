"""MinHash signatures of word shingles, and near-duplicate detection with LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.functions.columns import ColumnOrName
from flightmarts.llm.arrays import Ragged, splitmix64_mix
from flightmarts.llm.corpus import KEY_COLUMNS, semi_join_keys, to_keyed_documents
from flightmarts.llm.linking import (
    cluster_similar_sets,
    add_component,
    add_component_id,
)
from flightmarts.llm.tasks import Columns, map_texts, materialize, apply_text_udf
from flightmarts.llm.words import SHINGLE_WORDS, build_shingle_sets, shingles
from flightmarts.operators.joins import join_aggregate

# Number of shingles permuted at a time, chosen so that their values stay in the CPU cache.
_TILE_SIZE = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """A family of permutations ``(a * x + b) mod 2**64 div 2**32`` of 32-bit shingle hashes.

    Multiply-add-shift hashing is strongly universal, so the signatures of two texts match at each
    position with a probability close to their Jaccard similarity.
    """

    permutations: int = 128
    shingle_words: int = SHINGLE_WORDS
    seed: int = 1

    def signature(self, text: ColumnOrName) -> Column:
        """Return an array with the full text's minimum shingle hash under each permutation.

        Null texts and texts without words share one signature, filled with the maximum value.
        """

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return _to_list_array(self.minima(shingles(texts, self.shingle_words)))

        return apply_text_udf(text, compute_signatures, "array<bigint>")

    def minima(self, sets: Ragged) -> np.ndarray:
        """Compute the signature matrix, with one row per set of hashes."""
        coefficients = splitmix64_mix(
            splitmix64_mix(np.arange(1, 2 * self.permutations + 1)) + self.seed
        ).reshape(-1, 2)
        min_hashes = np.full((self.permutations, len(sets)), 2**64 - 1, np.uint64)
        hashes = sets.values >> 32
        row_indices = sets.row_numbers()
        for start in range(0, len(hashes), _TILE_SIZE):
            tile = hashes[start : start + _TILE_SIZE]
            tile_rows, row_offsets = np.unique(
                row_indices[start : start + _TILE_SIZE], return_index=True
            )
            permuted = np.empty_like(tile)
            tile_minima = np.empty_like(min_hashes[:, tile_rows], order="C")
            for (multiplier, increment), minima in zip(
                coefficients, tile_minima, strict=True
            ):
                np.multiply(tile, multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, row_offsets, out=minima)
            min_hashes[:, tile_rows] = np.minimum(min_hashes[:, tile_rows], tile_minima)
        return min_hashes.T >> 32


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def fingerprint(signature: ColumnOrName) -> Column:
    """Format a signature as a hex string, with eight digits per value."""
    hex_values = F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(hex_values, ""))


def near_duplicate_classes(
    documents: DataFrame,
    family: MinHash = MinHash(),
    band_rows: int = 6,
    percent: int = 80,
) -> DataFrame:
    """Return (``doc_id``, ``class_id``) per row, where ``class_id`` is the cluster's minimum id.

    Documents whose signatures match on a whole band are candidates, and are linked if their exact
    Jaccard similarity is at least ``percent``. With the defaults, recall is 99.8% for pairs at 80%
    similarity. Null texts and texts without words form singleton clusters. Duplicate rows are
    preserved, and null ids are ignored when choosing ``class_id``.
    """
    n_bands = family.permutations // band_rows

    def compute_band_hashes(batch: pa.RecordBatch) -> Columns:
        set_ids, sets = build_shingle_sets(batch["text"], family.shingle_words)
        bands = family.minima(sets)[:, : n_bands * band_rows].reshape(
            len(sets), n_bands, band_rows
        )
        band_hashes = splitmix64_mix(np.arange(n_bands))
        for row in range(band_rows):
            band_hashes = splitmix64_mix(band_hashes + bands[:, :, row])
        id_columns = {name: batch[name] for name in ("doc_id", *KEY_COLUMNS)}
        return {
            **id_columns,
            "set_id": set_ids,
            "size": sets.lengths,
            "bands": _to_list_array(band_hashes),
        }

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        set_ids, sets = build_shingle_sets(batch["text"], family.shingle_words)
        return {"set_id": set_ids, "size": sets.lengths, "shingles": sets.to_lists()}

    set_schema = "set_id bigint, size bigint"
    schema = f"doc_id bigint, doc_rank bigint, text_key int, {set_schema}, bands array<bigint>"
    members = materialize(
        map_texts(to_keyed_documents(documents), compute_band_hashes, schema)
    )
    entries = (
        members.where("size > 0")
        .dropDuplicates(["set_id"])
        .select(*KEY_COLUMNS, "set_id", "size", F.explode("bands").alias("token"))
    )
    shared_buckets = entries.groupBy("token").count().where("count > 1").select("token")
    postings = materialize(join_aggregate(entries, shared_buckets, ["token"]))
    candidate_texts = semi_join_keys(
        documents, postings.select(*KEY_COLUMNS).distinct()
    ).select("text")
    sets = map_texts(
        candidate_texts, compute_shingles, f"{set_schema}, shingles array<bigint>"
    )
    components = cluster_similar_sets(
        postings.drop(*KEY_COLUMNS).withColumn("needs", F.lit(1)),
        materialize(sets.dropDuplicates(["set_id"])),
        percent,
    )
    clustered = add_component_id(add_component(members.drop("bands"), components))
    return clustered.select("doc_id", F.col("component_id").alias("class_id"))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return Ragged(matrix.ravel(), np.arange(n_rows + 1) * n_cols).to_lists()
