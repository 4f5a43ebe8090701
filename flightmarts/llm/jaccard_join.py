"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending frequency, two sets that share ``t`` shingles must share at least
``m`` among the first ``size - t + m`` of each. A larger ``m`` means longer prefixes to join but
fewer candidates to verify, so ``m`` is chosen per document by estimated cost (Wang, Li and Feng,
2012). Shingles and whole sets are compared by their 64-bit hashes.
"""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmarts.llm.corpus import (
    KEY_COLUMNS,
    semi_join_keys,
    to_keyed_documents,
    anti_join_keys,
)
from flightmarts.llm.linking import (
    cluster_similar_sets,
    find_similar_pairs,
    add_component,
    add_component_id,
)
from flightmarts.llm.shared_keys import find_shared_keys
from flightmarts.llm.tasks import Columns, map_texts, materialize
from flightmarts.llm.words import SHINGLE_WORDS, build_shingle_sets
from flightmarts.operators.joins import join_aggregate

SIMILARITY_PERCENT = 80

# Options for the minimum number of matching prefix shingles; one is chosen per document.
MIN_MATCH_OPTIONS = (1, 2, 3, 4, 6, 8)

# Columns holding the 64-bit words of an XOR bitmap; each shared shingle in a set flips one bit.
_BITMAP_COLUMNS = [f"bits_{word_index}" for word_index in range(4)]


class JaccardJoinResult(NamedTuple):
    """Result of the self-join. Documents with identical shingle sets share one ``set_id``.

    ``members`` has (``doc_id``, ``set_id``, ``n_shingles``, ``n_links``) for each input row, and
    ``pairs`` has one row (``one``, ``other``, ``similarity``) per pair of similar sets.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return (``doc_id``, ``n_shingles``, ``component_id``) for each row of ``documents``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least ``percent``,
    and ``component_id`` is the minimum id in the connected component. Null texts and texts without
    words are never linked. Duplicate rows are preserved. Rows with a null id are linked as usual,
    and ``component_id`` is null only if every id in the component is null.
    """
    members = add_component_id(_assign_components(documents, percent, shingle_words))
    return members.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def find_jaccard_links(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct sets and count the other rows linked to each row.

    Exact duplicates are only counted. Near duplicates are enumerated as pairs, so the cost grows
    with the number of links; ``jaccard_components`` is cheaper if only the clusters are needed.
    Null texts and texts without words have no links. Duplicate rows and rows with a null id are
    counted as usual.
    """
    members, sets = _build_shingle_sets(documents, percent, shingle_words)
    prefixes = build_adaptive_prefixes(sets, percent)
    pairs = materialize(
        find_similar_pairs(
            prefixes, sets, percent, partial(_passes_candidate_filters, percent)
        )
    )
    set_counts = (
        members.where("size > 0").groupBy("set_id").agg(F.count("*").alias("copies"))
    )
    edges = (
        pairs.select("one", "other")
        .union(pairs.select("other", "one"))
        .toDF("linked", "set_id")
    )
    neighbor_counts = join_aggregate(edges, set_counts, ["set_id"]).select(
        "linked", "copies"
    )
    duplicate_counts = set_counts.withColumn("copies", F.col("copies") - 1)
    link_counts = (
        duplicate_counts.union(neighbor_counts)
        .groupBy("set_id")
        .agg(F.sum("copies").alias("n_links"))
    )
    with_counts = join_aggregate(members, link_counts, ["set_id"], "left").fillna(
        0, "n_links"
    )
    return JaccardJoinResult(
        with_counts.selectExpr("doc_id", "set_id", "size AS n_shingles", "n_links"),
        pairs,
    )


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``jaccard_components``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash and
    then by the other columns, so identical rows are also deduplicated. Rows without words are
    always kept.
    """
    members = _assign_components(documents, percent, shingle_words).where("size > 0")
    key_counts = members.groupBy("component", *KEY_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    canonical_keys = key_counts.groupBy("component").agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("winner")
    )
    flagged_keys = join_aggregate(key_counts, canonical_keys, ["component"])
    flagged_keys = flagged_keys.select(
        *KEY_COLUMNS,
        "copies",
        (F.struct(*KEY_COLUMNS) == F.col("winner")).alias("stays"),
    )
    duplicate_keys = materialize(flagged_keys.where("copies > 1 OR NOT stays"))

    canonical_rows = semi_join_keys(documents, duplicate_keys.where("stays"))
    row_struct = F.struct("*")
    deduplicated = canonical_rows.groupBy("doc_id", "text").agg(
        F.min_by(row_struct, F.to_json(row_struct)).alias("row")
    )
    return anti_join_keys(documents, duplicate_keys).union(deduplicated.select("row.*"))


def build_adaptive_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build the prefix postings (``token``, ``position``) of each set, with the set's metadata.

    ``private`` counts the shingles unique to a set. As the rarest shingles, they occupy the start
    of its prefix, but produce no postings. ``needs`` is the minimum number of matches that the
    prefix was extended for.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg((F.count("*") - 1).alias("partners"))
        .where("partners > 0")
    )
    word_index = F.pmod(F.shiftright("token", 6), len(_BITMAP_COLUMNS))
    bit_mask = F.expr("1L << int(token & 63)")
    bitmap_aggs = [
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    ranked = (
        join_aggregate(postings, shared_tokens, ["token"])
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("partners", "token"))).alias("ranked"),
            *bitmap_aggs,
        )
    )
    min_overlap = _ceil_div(percent * F.col("size"), 100)
    base_prefixes = ranked.select(
        "set_id",
        "size",
        *_BITMAP_COLUMNS,
        "ranked.partners",
        F.col("ranked.token").alias("tokens"),
        (F.col("size") - F.size("ranked")).alias("private"),
        (F.size("ranked") - min_overlap + 1).cast("int").alias("length"),
    ).where("length > 0")
    option_costs = [
        F.when(
            min_overlap >= min_matches,
            F.struct(
                _estimate_prefix_cost(min_matches).alias("cost"),
                F.lit(min_matches).alias("needs"),
            ),
        )
        for min_matches in MIN_MATCH_OPTIONS
    ]
    with_min_matches = base_prefixes.withColumn(
        "needs", F.array_min(F.array(*option_costs)).needs
    )
    prefix = F.slice("tokens", 1, F.col("length") + F.col("needs") - 1)
    exploded = with_min_matches.select(
        "*", F.posexplode(prefix).alias("place", "token")
    )
    position = (F.col("private") + F.col("place")).alias("position")
    return exploded.select(
        "token", position, "set_id", "size", "needs", "private", *_BITMAP_COLUMNS
    )


def _assign_components(
    documents: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return each row's id, ``KEY_COLUMNS``, set ``size`` and ``component``.

    Identical sets are deduplicated before the similarity join.
    """
    members, sets = _build_shingle_sets(documents, percent, shingle_words)
    prefixes = build_adaptive_prefixes(sets, percent)
    return add_component(
        members,
        cluster_similar_sets(
            prefixes, sets, percent, partial(_passes_candidate_filters, percent)
        ),
    )


def _build_shingle_sets(
    documents: DataFrame, percent: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the shared shingles of sets that can meet the threshold."""
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")

    def compute_set_metadata(batch: pa.RecordBatch) -> Columns:
        set_ids, sets = build_shingle_sets(batch["text"], shingle_words)
        id_columns = {name: batch[name] for name in ("doc_id", *KEY_COLUMNS)}
        return {**id_columns, "set_id": set_ids, "size": sets.lengths}

    texts = to_keyed_documents(documents)
    schema = "doc_id bigint, doc_rank bigint, text_key int, set_id bigint, size bigint"
    members = materialize(map_texts(texts, compute_set_metadata, schema))
    shared_shingles = find_shared_keys(
        texts.select("text"),
        lambda batch: build_shingle_sets(batch["text"], shingle_words),
        expected_keys=members.agg(F.sum("size")).first()[0] or 0,
    ).toDF("set_id", "shingles")
    set_sizes = members.groupBy("set_id").agg(F.max("size").alias("size"))
    can_meet_threshold = 100 * F.size("shingles").cast("bigint") >= percent * F.col(
        "size"
    )
    return members, materialize(
        shared_shingles.join(set_sizes, "set_id").where(can_meet_threshold)
    )


def _estimate_prefix_cost(min_matches: int) -> Column:
    """Estimate a prefix's cost as postings scanned plus shingles compared during verification.

    Each candidate takes ``min_matches`` token matches, at least one of them in the base prefix.
    """

    def count_matches(extra_length: int) -> Column:
        posting_counts = F.slice("partners", 1, F.col("length") + extra_length)
        return F.aggregate(posting_counts, F.lit(0.0), lambda acc, x: acc + x)

    return count_matches(min_matches - 1) + F.col("size") * F.least(
        count_matches(min_matches - 1) / min_matches, count_matches(0)
    )


def _passes_candidate_filters(percent: int, one: Column, other: Column) -> Column:
    """Check whether a token match passes the prefix and bitmap filters.

    The shingle must fall within both prefixes, given the pair's required overlap. The pair is also
    pruned if a lower bound on its symmetric difference is too large: the shingles unique to either
    set, plus the Hamming distance between their bitmaps (Sandes et al., 2020).
    """
    min_overlap = _ceil_div(percent * (one.size + other.size), 100 + percent)
    remaining = F.least(one.size - one.position, other.size - other.position)
    in_prefixes = remaining + F.least(one.needs, other.needs) > min_overlap
    hamming_distance = sum(
        F.bit_count(one[name].bitwiseXOR(other[name])) for name in _BITMAP_COLUMNS
    )
    min_difference = one.private + other.private + hamming_distance
    return in_prefixes & (one.size + other.size - min_difference >= 2 * min_overlap)


def _ceil_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value + (divisor - 1), F.lit(divisor))
