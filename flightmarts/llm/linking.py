"""Cluster similar sets from an inverted index, without all-pairs comparison in large clusters.

Sets already in the same connected component need no comparison. A few probes sampled from each
posting list are first compared with the rest of the list, which merges a large cluster of near
duplicates in linear time. Each later pass uses more probes, and the final pass compares every pair
still in different components. The result is the same as comparing all pairs in every list.

Texts that resemble a cluster but miss the threshold are paired with all its members. When such
pairs outnumber the postings, they are verified inside the posting list join, so that only similar
pairs are shuffled.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.components import connected_components
from flightmarts.llm.tasks import Columns, map_partitions, materialize
from flightmarts.operators.conform import create_empty_df
from flightmarts.operators.joins import broadcast_if_small, join_aggregate

CandidatePredicate = Callable[[Column, Column], Column]

INITIAL_PROBES = 4
PROBE_GROWTH_FACTOR = 8

_SAMPLING_RANGE = 2**53

# Columns holding the 64-bit words of a parity bitmap; each shingle in a set flips one bit.
_PARITY_COLUMNS = [f"parity_{word_index}" for word_index in range(16)]


def cluster_similar_sets(
    postings: DataFrame,
    sets: DataFrame,
    percent: int,
    admits: CandidatePredicate | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of candidates with Jaccard similarity >= ``percent``.

    ``postings`` has one row (``token``, ``set_id``, ``size``, ``needs``, ...) per posting list
    entry. Two sets are candidates if they co-occur in at least as many lists as the smaller of
    their ``needs``, counting only the entry pairs that ``admits`` accepts. ``sets`` has
    (``set_id``, ``size``, ``shingles``) and may omit shingles that are unique to one set.
    """
    components = create_empty_df(postings.sparkSession, "node bigint, component bigint")
    entries = materialize(postings.withColumn("component", F.col("set_id")))
    for iteration in count():
        probes = INITIAL_PROBES * PROBE_GROWTH_FACTOR**iteration
        token_stats = materialize(_find_multi_component_postings(entries))
        total_comparisons, probe_comparisons = token_stats.agg(
            F.sum(F.col("members") * F.col("outsiders")),
            F.sum(F.col("members") * F.least("outsiders", F.lit(probes))),
        ).first()
        if total_comparisons is None:
            break
        is_final_pass = total_comparisons <= 2 * probe_comparisons
        # Materialize so that each join can split a skewed posting list across tasks.
        pending_entries = materialize(entries.join(token_stats, "token"))
        generate_pairs = partial(
            _generate_candidate_pairs,
            None if is_final_pass else probes,
            percent,
            admits,
        )
        # The first pass needs nearly all sets and produces only a few pairs per posting.
        required_sets = (
            _filter_sets_with_postings(sets, pending_entries) if iteration else sets
        )
        if iteration and _is_pair_shuffle_larger(
            pending_entries, generate_pairs(pending_entries)
        ):
            entries_with_shingles = pending_entries.join(
                _add_parity_bitmaps(required_sets), "set_id"
            )
            edges = _candidates(
                _verify_candidate_pairs(generate_pairs(entries_with_shingles), percent)
            )
        else:
            edges = _verified(
                _candidates(generate_pairs(pending_entries)), required_sets, percent
            )
        components = connected_components(
            edges.select("one", "other").union(components)
        )
        if is_final_pass:
            break
        # Once every entry outside a list's largest component has been a probe, the list is only
        # needed by sets that require multiple matches.
        remaining_entries = pending_entries.where(
            (F.col("outsiders") > probes) | (F.col("needs") > 1)
        )
        entries = materialize(
            add_component(remaining_entries.select(*postings.columns), components)
        )
    return components


def find_similar_pairs(
    postings: DataFrame,
    sets: DataFrame,
    percent: int,
    admits: CandidatePredicate | None = None,
) -> DataFrame:
    """Return one row (``one``, ``other``, ``similarity``) per pair of similar sets.

    Takes the same arguments as ``cluster_similar_sets``.
    """
    entries = materialize(postings.withColumn("component", F.col("set_id")))
    entries_with_stats = materialize(
        join_aggregate(entries, _find_multi_component_postings(entries), ["token"])
    )
    return _verified(
        _candidates(
            _generate_candidate_pairs(None, percent, admits, entries_with_stats)
        ),
        sets,
        percent,
    )


def add_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``set_id``."""
    joined = rows.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def add_component_id(members: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum ``doc_id``. Empty sets keep their own id."""
    min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_id = F.when(F.col("size") > 0, F.col("smallest")).otherwise(
        F.col("doc_id")
    )
    return join_aggregate(members, min_doc_ids, ["component"]).withColumn(
        "component_id", component_id
    )


def _find_multi_component_postings(entries: DataFrame) -> DataFrame:
    """Find the posting lists that span multiple components.

    Returns each list's size, its largest component and the number of entries outside that component.
    """
    component_counts = entries.groupBy("token", "component").agg(
        F.count("*").cast("double").alias("share")
    )
    token_stats = component_counts.groupBy("token").agg(
        F.sum("share").alias("members"),
        (F.sum("share") - F.max("share")).alias("outsiders"),
        F.max_by("component", "share").alias("largest"),
    )
    return token_stats.where("outsiders > 0")


def _filter_sets_with_postings(sets: DataFrame, entries: DataFrame) -> DataFrame:
    return sets.join(
        broadcast_if_small(entries.select("set_id").distinct()), "set_id", "left_semi"
    )


def _generate_candidate_pairs(
    probes: int | None,
    percent: int,
    admits: CandidatePredicate | None,
    entries: DataFrame,
) -> DataFrame:
    """Pair each posting list's probes with its entries from other components.

    About ``probes`` entries are sampled from outside the largest component; ``None`` uses them all.
    """
    sample_value = (
        F.pmod(F.xxhash64("set_id", F.lit(probes)), F.lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
    )
    is_probe = F.col("component") != F.col("largest")
    if probes is not None:
        is_probe &= sample_value * F.col("outsiders") < probes
    entries = entries.withColumns({"draw": sample_value, "is_probe": is_probe})
    entry = F.struct(*entries.drop("token", "members", "outsiders", "largest").columns)
    one, other = F.col("one"), F.col("other")
    # Keep the probes on the right: a sort-merge join buffers that side in memory for each key.
    token_matches = (
        entries.select("token", entry.alias("other"))
        .join(entries.where("is_probe").select("token", entry.alias("one")), "token")
        .where(
            (one.component != other.component)
            & (~other.is_probe | (one.set_id < other.set_id))
        )
        .where(
            100 * F.least(one.size, other.size)
            >= percent * F.greatest(one.size, other.size)
        )
    )
    return token_matches if admits is None else token_matches.where(admits(one, other))


def _is_pair_shuffle_larger(entries: DataFrame, token_matches: DataFrame) -> bool:
    """Check if shuffling one set per pair costs more than two per posting (one per join side)."""
    one, other = F.col("one"), F.col("other")
    pair_hash = F.xxhash64(
        F.least(one.set_id, other.set_id), F.greatest(one.set_id, other.set_id)
    )
    estimated_pairs = F.least(
        F.approx_count_distinct(pair_hash), F.sum(1 / F.least(one.needs, other.needs))
    )
    pair_shuffle_size = (
        token_matches.agg(estimated_pairs * F.avg(one.size)).first()[0] or 0
    )
    return pair_shuffle_size > 2 * entries.agg(F.sum("size")).first()[0]


def _add_parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Return ``set_id``, ``shingles`` and the ``_PARITY_COLUMNS`` for each set."""

    def compute_bitmaps(batch: pa.RecordBatch) -> Columns:
        shingle_lists = batch["shingles"]
        shingles = shingle_lists.flatten().to_numpy()
        row_indices = shingle_lists.value_parent_indices().to_numpy()
        bitmaps = np.zeros((len(_PARITY_COLUMNS), len(shingle_lists)), np.int64)
        np.bitwise_xor.at(
            bitmaps,
            ((shingles >> 6) % len(_PARITY_COLUMNS), row_indices),
            1 << (shingles & 63),
        )
        return {
            "set_id": batch["set_id"],
            "shingles": shingle_lists,
            **dict(zip(_PARITY_COLUMNS, bitmaps)),
        }

    parity_schema = ", ".join(f"{name} bigint" for name in _PARITY_COLUMNS)
    schema = f"set_id bigint, shingles array<bigint>, {parity_schema}"
    return map_partitions(sets, lambda batches: map(compute_bitmaps, batches), schema)


def _verify_candidate_pairs(token_matches: DataFrame, percent: int) -> DataFrame:
    """Keep the matches whose sets meet the threshold, using the shingles attached to each entry.

    The Hamming distance between parity bitmaps is a lower bound on the number of differing
    shingles, so most dissimilar pairs are pruned without computing the intersection.
    """
    one, other = F.col("one"), F.col("other")
    hamming_distance = sum(
        F.bit_count(one[name].bitwiseXOR(other[name])) for name in _PARITY_COLUMNS
    )
    max_overlap = F.shiftright(
        F.size(one.shingles) + F.size(other.shingles) - hamming_distance, 1
    )
    overlap = F.size(F.array_intersect(one.shingles, other.shingles))
    total_size = one.size + other.size
    return token_matches.where(
        _meets_jaccard_threshold(max_overlap, total_size, percent)
        & _meets_jaccard_threshold(overlap, total_size, percent)
    )


def _candidates(token_matches: DataFrame) -> DataFrame:
    """Return the set pairs (``one``, ``other``) that have the required number of token matches."""
    one, other = F.col("one"), F.col("other")
    # Put the lower sample value first, so a probe's shingles are adjacent in the shuffle and
    # compress well.
    endpoints = [
        F.struct(side.draw.alias("draw"), side.set_id.alias("id"))
        for side in (one, other)
    ]
    return (
        token_matches.groupBy(
            F.least(*endpoints).id.alias("one"),
            F.greatest(*endpoints).id.alias("other"),
        )
        .agg((F.count("*") >= F.min(F.least(one.needs, other.needs))).alias("enough"))
        .where("enough")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    for side in ("one", "other"):
        set_struct = F.struct("size", "shingles").alias(f"{side}_set")
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), set_struct), side)
    overlap = F.size(F.array_intersect("one_set.shingles", "other_set.shingles")).cast(
        "bigint"
    )
    total_size = F.col("one_set.size") + F.col("other_set.size")
    similar_pairs = pairs.where(_meets_jaccard_threshold(overlap, total_size, percent))
    return similar_pairs.select(
        "one", "other", (overlap / (total_size - overlap)).alias("similarity")
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check if ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
    return (100 + percent) * overlap.cast("bigint") >= percent * total_size
